import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq

from lanewise.llm.queries import balanced_shards
from lanewise.llm.sharding import (
    BalanceConfig,
    assign_shards,
    pack_vectors,
    write_shards,
)
from tests.comparing import assert_same_rows, data_folder
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_table,
    with_clashing_columns,
)


def group_by_shard(rows: list) -> list[list]:
    """Group rows by shard, asserting that each shard's slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return list(shards.values())


def compute_shard_skew(shards: list[list], weight_fn) -> float:
    loads = [sum(map(weight_fn, rows)) for rows in shards]
    return (max(loads) - min(loads)) / np.mean(loads)


def test_pack_vectors_prefers_bin_with_most_capacity_in_dominant_dimension():
    demands = np.array([[6.0, 2.0], [1.0, 6.0], [5.0, 1.0], [0.0, 3.0]])
    assert pack_vectors(
        demands, np.full((2, 2), 0.5), BalanceConfig(weights=(1, 1)), wave=4
    ).tolist() == [0, 1, 1, 0]


def test_pack_vectors_skips_bin_with_insufficient_byte_capacity():
    demands = np.array([[9.0, 2.0], [1.0, 9.0], [3.0, 6.0], [5.0, 1.0]])
    assert pack_vectors(
        demands, np.full((2, 2), 0.5), BalanceConfig(weights=(1, 1)), wave=4
    ).tolist() == [0, 1, 1, 1]


def test_pack_vectors_matches_reference_dot_product_heuristic():
    rng = random.Random(1)
    config = BalanceConfig(n_shards=4)
    demands = [[rng.random() for _ in range(3)] for _ in range(200)]
    capacity = [sum(column) / 4 for column in zip(*demands)]
    remaining = [list(capacity) for _ in range(4)]
    expected = {}
    for i, demand in sorted(
        enumerate(demands), key=lambda item: -np.dot(item[1], config.weights)
    ):
        feasible_shards = [
            shard
            for shard in range(4)
            if remaining[shard][0] + config.slack * capacity[0] >= demand[0]
        ]
        candidates = feasible_shards or [
            max(range(4), key=lambda shard: remaining[shard][0])
        ]
        best_shard = max(
            candidates,
            key=lambda shard: sum(
                map(math.prod, zip(remaining[shard], demand, config.weights))
            ),
        )
        remaining[best_shard], expected[i] = [
            free - size for free, size in zip(remaining[best_shard], demand)
        ], best_shard
    assert (
        dict(
            enumerate(
                pack_vectors(np.array(demands), np.full((4, 3), 0.25), config, wave=200)
            )
        )
        == expected
    )


def test_duplicate_groups_of_any_size_are_colocated_and_other_shards_stay_balanced(
    spark,
):
    texts = [
        generate_text(count, 30) for count in (2, 100, 101, 2000) for _ in range(count)
    ]
    rows = assign_shards(
        documents(
            spark, enumerate(texts + [generate_text(-seed, 31) for seed in range(4000)])
        )
    ).collect()
    *other_shards, largest_shard = sorted(group_by_shard(rows), key=len)
    assert len({(row.text, row.shard) for row in rows}) == 4004 and (
        len(other_shards),
        len(largest_shard),
    ) == (15, 2000)
    assert compute_shard_skew(other_shards, lambda row: row.size) < 0.02


def test_query_balances_shards_and_colocates_duplicate_texts(spark):
    rows = balanced_shards(spark, data_folder("sf0.01")).collect()
    texts = {
        row["doc_id"]: row["text"].encode() for row in load_sample_table("documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert_same_rows([(*row[:4], row.grown_shard) for row in rows], expected)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    assert {row.shard for row in rows} == set(range(16)) and compute_shard_skew(
        group_by_shard(rows), lambda row: row.size
    ) < 0.03


def test_parallel_packing_balances_all_dimensions_with_large_duplicate_groups(
    large_network_spark,
):
    rng = random.Random(0)
    texts = [
        generate_text(seed, int(rng.lognormvariate(3, 1))).replace(
            " ", rng.choice([" ", "-"])
        )
        for seed in range(5000)
    ]
    texts += ["a third of all rows"] * 3000 + [generate_text(-1, 20)] * 600
    config = BalanceConfig(n_shards=8, lane_groups=2000, cell_rows=300)
    docs_df = documents(large_network_spark, enumerate(texts))
    rows = assign_shards(docs_df, config).collect()
    *other_shards, largest_shard = sorted(group_by_shard(rows), key=len)
    assert sum(row.text == "a third of all rows" for row in largest_shard) == 3000
    assert (
        compute_shard_skew([*other_shards, largest_shard], lambda row: row.size) < 0.02
    )
    # The shard with the 600 short duplicates must still reach its byte target, so it has more rows than the rest.
    assert (
        compute_shard_skew(other_shards, lambda row: row.n_tokens) < 0.05
        and compute_shard_skew(other_shards[:-1], lambda row: 1) < 0.05
    )
    assert len({row.shard for row in rows if row.text == texts[-1]}) == 1
    assert_same_rows(assign_shards(docs_df.repartition(3), config), rows)


def test_edge_case_rows_are_assigned_slots_and_written_in_order(spark, tmp_path):
    docs_df = with_clashing_columns(documents(spark, make_edge_case_rows()))
    sharded_df = assign_shards(docs_df, BalanceConfig(n_shards=3))
    sharded_rows = sharded_df.collect()
    group_by_shard(sharded_rows)
    expected = [
        (doc_id, len((text or "").encode()) + 1, "own digest")
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert_same_rows(
        [(row.doc_id, row.size, row.digest) for row in sharded_rows], expected
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        slots = [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_empty_table(spark):
    assert assign_shards(documents(spark, [])).isEmpty()
