"""Tests for the physical plan properties that determine whether the jobs scale."""

import re
from datetime import date

import pytest

from lanewise.operators.series import build_labelled_vectors
from lanewise.plans.features import build_features
from lanewise.plans.upserts import is_late, compute_affected_speeds
from lanewise.queries import find_queries
from lanewise.queries.dataset import Dataset
from tests.comparing import data_folder


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def build_sample_features(spark):
    dataset = Dataset(spark, data_folder("sf0.001"))
    return build_features(
        spark, date(2024, 11, 2), date(2024, 11, 3), dataset.network(), dataset.archives
    )


def test_features_push_down_time_filters_and_prune_columns(spark, plan_of):
    plan = plan_of(build_sample_features(spark))
    assert (
        len(
            re.findall(
                r"PushedFilters:.*GreaterThanOrEqual\(publish_time.*LessThan\(publish_time",
                plan,
            )
        )
        == 3
    )
    read_schemas = " ".join(re.findall("ReadSchema: (.*)", plan))
    assert not re.search("lanes|roads|description|message_id", read_schemas)


def test_features_use_native_operators_and_aggregate_before_every_shuffle(
    spark, plan_of
):
    plan = plan_of(build_sample_features(spark), "simple")
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop|Window ", plan)
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning.*\n(?:.*- Project .*\n)?(.*)", plan
    )
    assert shuffle_inputs and all("Aggregate" in node for node in shuffle_inputs)
    assert plan.count("BroadcastHashJoin") == 3


def test_network_above_broadcast_threshold_uses_salted_join(
    large_network_spark, plan_of
):
    plan = plan_of(build_sample_features(large_network_spark), "simple")
    assert "Broadcast" not in plan and "Cartesian" not in plan
    assert "salt" in plan


def test_narrow_lookup_is_broadcast_when_full_network_exceeds_threshold(spark, plan_of):
    session = spark.newSession()
    n_bytes = Dataset(session, data_folder("sf0.001")).network().n_bytes
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", n_bytes // 2)
    matched_df = find_queries()["weather_to_segments"](session, data_folder("sf0.001"))
    assert "BroadcastHashJoin" in plan_of(matched_df, "simple")


def test_label_join_avoids_broadcast_and_extra_shuffle(spark, plan_of):
    plan = plan_of(
        build_labelled_vectors(
            Dataset(spark, data_folder("sf0.001"))["feature_log"], 3, 900
        ),
        "simple",
    )
    assert "Broadcast" not in plan
    assert plan.count("Exchange") == 2


def test_affected_speeds_filter_by_day_and_station_before_parsing_timestamps(
    spark, plan_of
):
    dataset = Dataset(spark, data_folder("sf0.001"))
    affected_df = compute_affected_speeds(
        dataset["readings"].where(is_late(900)), dataset["readings"], dataset.network()
    )
    plan = plan_of(affected_df, "simple")
    assert (
        plan.index("partial_max(struct")
        < plan.index("Generate explode")
        < re.search(r"Join \[station_id#\d+L\].*LeftSemi", plan).start()
    )
    assert re.search(r"PushedFilters:.*StringStartsWith\(time", plan_of(affected_df))


def test_segment_filter_is_pushed_down(spark, plan_of):
    series_df = find_queries()["actual_speed_series"](
        spark, data_folder("sf0.001"), [1, 2]
    )
    assert re.search(r"PushedFilters:.*In\(segment_id", plan_of(series_df))


def test_top_bottlenecks_use_partial_window_group_limit(spark, plan_of):
    plan = plan_of(
        find_queries()["top_bottlenecks"](spark, data_folder("sf0.001")), "simple"
    )
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_lane_closures_prune_nested_road_fields(spark, plan_of):
    plan = plan_of(find_queries()["lane_closure_hours"](spark, data_folder("sf0.001")))
    assert (
        "roads:array<struct<name:string,direction:string,lanes_closed:bigint>>" in plan
    )


@pytest.mark.parametrize(
    "name",
    ["stuck_detectors", "fill_speed_gaps", "peak_hour_flow", "congestion_episodes"],
)
def test_series_are_aggregated_by_slot_before_window_functions(spark, plan_of, name):
    plan = plan_of(find_queries()[name](spark, data_folder("sf0.001")), "simple")
    assert plan.rindex("Window ") < plan.rindex("partial_max")
