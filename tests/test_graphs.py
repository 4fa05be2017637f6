"""Compare the iterative jobs with brute-force references, using small task limits to force the distributed paths."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest

from lanewise.analytics.incidents import incident_history
from lanewise.analytics.related_incidents import cluster_incidents
from lanewise.analytics.travel_times import experienced_travel_time
from lanewise.graph.components import with_connected_components
from lanewise.graph.imputation import impute_network_speeds
from lanewise.graph.linear_systems import solve
from lanewise.graph.roads import fastest_routes, allowed_turns
from lanewise.operators.frames import fan_out_join
from lanewise.queries import traffic
from lanewise.queries.dataset import Dataset
from tests.building import T, make_feeds, make_df, incident, make_network, segment
from tests.comparing import assert_same_rows, data_folder
from tests.geodesy import geodesic_miles

SPEEDS_SCHEMA = "segment_id long, timestamp long, speed double"


def build_adjacency(edges) -> dict:
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    return neighbours


def find_reachable_nodes(start_nodes, neighbours) -> frozenset:
    visited = set(start_nodes)
    queue = list(start_nodes)
    for node in queue:
        queue += neighbours[node] - visited
        visited |= neighbours[node]
    return frozenset(visited)


@pytest.mark.parametrize("edges_per_task", [100, 10_000])
def test_connected_components_of_long_chain_hub_and_random_edges(spark, edges_per_task):
    rng = Random(2)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *[(300, spoke) for spoke in range(300, 500)]]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(100)]
    edges_df = make_df(spark, [*edges, (0, None), (300, None)], "one long, other long")
    components = defaultdict(set)
    for node, component in with_connected_components(
        spark.range(720), "id", edges_df, edges_per_task
    ).collect():
        components[component].add(node)
    neighbours = build_adjacency(edges)
    assert set(map(frozenset, components.values())) == {
        find_reachable_nodes([node], neighbours) for node in range(720)
    }


@pytest.mark.parametrize("crowded_pairs", [0, 10**6])
def test_incident_clusters_match_brute_force_connected_components(
    spark, monkeypatch, crowded_pairs
):
    monkeypatch.setattr(
        "lanewise.analytics.related_incidents.CROWDED_PAIRS", crowded_pairs
    )
    rng = Random(4)
    origins = [
        (rng.uniform(37.5, 37.62), rng.uniform(-122, -121.88), rng.randrange(9000))
        for _ in range(40)
    ]
    points = [
        (
            lat + rng.uniform(0, 0.008),
            lon + rng.uniform(0, 0.008),
            T + offset + rng.randrange(900),
        )
        for lat, lon, offset in origins * 6 + origins[:1] * 120
    ]
    rows = [
        incident(ts, "INCIDENT", "Major", lat, lon, id=str(n), message_id=str(n))
        for n, (lat, lon, ts) in enumerate(points)
    ]
    neighbours = build_adjacency(
        (m, n)
        for m, left in enumerate(points)
        for n, right in enumerate(points[:m])
        if abs(left[2] - right[2]) <= 1800
        and abs(left[0] - right[0]) < 0.02
        and geodesic_miles(left, right) <= 1
    )
    expected = []
    for members in {find_reachable_nodes([n], neighbours) for n in range(len(points))}:
        start_ts, cluster_id = min((points[n][2], str(n)) for n in members)
        expected += [
            (str(n), cluster_id, len(members), points[n][2] - start_ts) for n in members
        ]
    assert_same_rows(
        cluster_incidents(make_feeds(spark, incidents=rows)["incidents"]), expected
    )


@pytest.mark.parametrize(
    ("bridge_miles", "sizes"), [(0.9999, [1201]), (1.0001, [600, 601])]
)
def test_dense_incident_clusters_merge_only_if_a_pair_is_within_radius(
    spark, bridge_miles, sizes
):
    def shift_north(point: tuple, miles: float) -> tuple:
        degrees = 0.01 * miles / geodesic_miles(point, (point[0] + 0.01, point[1]))
        return point[0] + degrees, point[1]

    south_row = [(37.5, -122 + step * 2e-6) for step in range(600)]
    points = [
        *south_row,
        *(shift_north(point, 1.002) for point in south_row),
        shift_north(south_row[317], bridge_miles),
    ]
    rows = [
        incident(T, "INCIDENT", "Major", *point, id=str(n), message_id=str(n))
        for n, point in enumerate(points)
    ]
    clusters_df = cluster_incidents(make_feeds(spark, incidents=rows)["incidents"])
    assert_same_rows(
        clusters_df.select("cluster_id", "cluster_size").distinct().drop("cluster_id"),
        zip(sizes),
    )


def test_inconsistent_linear_system_raises_instead_of_looping(spark):
    entries = [
        ("s", 0, 0, 1.0),
        ("s", 0, 1, -1.0),
        ("s", 1, 0, -1.0),
        ("s", 1, 1, 1.0),
        ("s", 0, None, 1.0),
    ]
    with pytest.raises(Exception, match="do not converge"):
        solve(
            make_df(
                spark, entries, "system string, row long, column long, value double"
            )
        ).collect()


def test_fan_out_join_spreads_skewed_key_across_tasks(spark):
    rows = [(way_id, 0) for way_id in range(300)]
    incoming_df, outgoing_df = (
        make_df(spark, rows, f"{name} long, hub long") for name in ("way_in", "way_out")
    )
    pairs_df = fan_out_join(incoming_df, outgoing_df, "hub", per_part=10).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    n_rows, n_pairs, n_tasks = pairs_df.selectExpr(
        "count(*)", "count(DISTINCT way_in, way_out)", "count(DISTINCT task)"
    ).first()
    assert n_rows == n_pairs == 300**2 and n_tasks > 4


def test_incident_history_merges_periods_across_blocks(spark):
    severities = ["Minor", "Minor", "Minor", None, None, "Major", "Minor", "Minor"]
    rows = [
        incident(0, "INCIDENT", label, 0.0, 0.0, n, id="a", message_id=str(n))
        for n, label in enumerate(severities)
    ]
    history_df = incident_history(
        make_feeds(spark, incidents=rows * 2)["incidents"], n_blocks=4
    )
    periods_df = history_df.selectExpr(
        "period",
        "severity",
        "valid_from div 1000000",
        "valid_to div 1000000",
        "n_messages",
    )
    assert_same_rows(
        periods_df,
        [
            (1, "Minor", 0, 3, 3),
            (2, None, 3, 5, 2),
            (3, "Major", 5, 6, 1),
            (4, "Minor", 6, None, 2),
        ],
    )


def test_fastest_routes_match_floyd_warshall_with_cycles_and_ties(spark):
    rng = Random(6)
    edges = [(n, (n + 1) % 50) for n in range(50)] + [
        (rng.randrange(50), rng.randrange(50)) for _ in range(8)
    ]
    lengths = [rng.choice([0.7, 1.4, 1.4, 2.1]) for _ in edges[1:]] + [31.0]
    network = make_network(
        spark,
        [
            segment(n, {"1": 1}, postmiles=(0, lengths[n]), ends=edges[n])
            for n in range(len(edges))
        ],
    )
    cost = np.array(
        [
            [lengths[m] if src[1] == dst[0] else np.inf for m, dst in enumerate(edges)]
            for src in edges
        ]
    )
    for via in range(len(edges)):
        cost = np.minimum(cost, cost[:, [via]] + cost[[via], :])
    totals = [
        (n, m, float(lengths[n] + path_cost))
        for (n, m), path_cost in np.ndenumerate(cost)
        if n != m
    ]
    assert_same_rows(
        fastest_routes(make_df(spark, [], SPEEDS_SCHEMA), network),
        [row for row in totals if row[2] <= 30],
    )


def test_experienced_travel_time_is_independent_of_tile_boundaries(spark):
    rng = Random(7)
    speeds = {
        (n, T + 300 * slot): rng.choice([4.0, 30.0, 60.0])
        for n in range(5)
        for slot in rng.sample(range(30), 22)
    }
    expected = []
    for departure in [ts for n, ts in speeds if n == 0]:
        seconds, n_imputed = 0.0, 0
        for n in range(5):
            key = (n, int(departure + round(seconds, 3)) // 300 * 300)
            seconds = seconds + 3600 * 2.5 / speeds.get(key, 60)
            n_imputed = n_imputed + (key not in speeds)
        expected.append((1, departure, seconds, n_imputed))
    network = make_network(
        spark,
        [segment(n, {"1": 1}, postmiles=(2.5 * n, 2.5 * n + 2.5)) for n in range(5)],
    )
    speeds_df = make_df(
        spark, [(*key, speed) for key, speed in speeds.items()], SPEEDS_SCHEMA
    )
    assert_same_rows(
        experienced_travel_time(
            speeds_df, network, leg_segments=2, block_seconds=3600, overlap=600
        ),
        expected,
    )


def reference_harmonic_estimates(speeds, turns) -> list[tuple]:
    neighbours = build_adjacency(turns)
    speeds_by_time = defaultdict(dict)
    estimates = []
    for segment_id, ts, speed in speeds:
        speeds_by_time[ts][segment_id] = speed
    for ts, observed in speeds_by_time.items():
        missing = sorted(find_reachable_nodes(observed, neighbours) - observed.keys())
        laplacian = [
            [len(neighbours[n]) * (n == m) - (m in neighbours[n]) for m in missing]
            for n in missing
        ]
        rhs = [sum(observed.get(m, 0.0) for m in neighbours[n]) for n in missing]
        estimates += [
            (n, ts, float(speed))
            for n, speed in zip(
                missing, np.linalg.solve(laplacian, rhs) if missing else []
            )
        ]
    return estimates


@pytest.mark.parametrize("entries_per_task", [60, 10_000])
def test_single_task_and_distributed_imputation_match_reference(
    spark, entries_per_task
):
    rng = Random(8)
    edges = [(n, n + 1) for n in range(30)] + [
        (9, 3),
        (20, 19),
        (25, 25),
        (40, 41),
        (41, 42),
        (50, 51),
    ]
    network = make_network(
        spark, [segment(n, {"1": 1}, ends=edge) for n, edge in enumerate(edges)]
    )
    observed_segments = {
        T: [0, 29],
        T + 300: [33, 99],
        T + 600: rng.sample(range(36), 20),
    }
    speeds = [
        (n, ts, rng.uniform(5, 80))
        for ts, segment_ids in observed_segments.items()
        for n in segment_ids
    ]
    turns = [
        (n, m)
        for n, src in enumerate(edges)
        for m, dst in enumerate(edges)
        if n != m and src[1] == dst[0]
    ]
    estimates_df = impute_network_speeds(
        make_df(spark, speeds, SPEEDS_SCHEMA), network, entries_per_task
    )
    assert_same_rows(estimates_df, reference_harmonic_estimates(speeds, turns))


def test_imputation_of_logged_speeds_matches_reference(spark):
    dataset = Dataset(spark, data_folder("sf0.01"))
    expected = reference_harmonic_estimates(
        dataset.speeds().collect(), allowed_turns(dataset.network()).collect()
    )
    assert expected
    assert_same_rows(traffic.impute_network_speeds(spark, dataset.folder), expected)
