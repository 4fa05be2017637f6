from random import Random

import pytest
from pyspark.sql.functions import col

from lanewise.functions import geo, times, vector
from lanewise.functions.common import percentile_rank, speed_band
from tests.building import T, make_df
from tests.geodesy import geodesic_miles


def apply_column_function(spark, function, values, data_type="string") -> dict:
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", function(col("value"))).collect())


def test_reading_time(large_network_spark):
    expected = {
        "01/15/2024 08:00:00": T,
        "1/15/2024 8:0:0": T,
        "11/05/2023 01:30:00": 1699173000,
        "11/5/2023 1:30:00": 1699173000,
        "03/10/2024 02:30:00": 1710066600,
    }
    invalid = [
        "02/30/2024 08:00:00",
        "2/30/2024 8:00:00",
        "01/15/2024 24:00:00",
        "01/15/2024 08:00:60",
        "01/15/24 8:0:0",
    ]
    expected |= dict.fromkeys(
        [
            *invalid,
            "01/15/2024 08:00:00\n",
            " 1/15/2024 08:00:00",
            "01/15/2024",
            "",
            None,
        ]
    )
    assert (
        apply_column_function(large_network_spark, times.reading_time, expected)
        == expected
    )


def test_incident_time(large_network_spark):
    valid = [
        "2024-01-15T16:00Z",
        "2024-01-15T16:00",
        "2024-01-15T16:00:00.999999999",
        "2024-01-15T08:00:00.9-08:00",
    ]
    invalid = [
        "2024-01-15",
        "2024-01-15 16:00",
        "2024-02-30T16:00Z",
        "2024-01-15T16:00z",
        "2024-01-15T16:00+0800",
        None,
    ]
    expected = dict.fromkeys([*valid, "2024-01-15T21:45+05:45"], T) | dict.fromkeys(
        invalid
    )
    assert (
        apply_column_function(large_network_spark, times.incident_time, expected)
        == expected
    )


def test_epoch_time_is_unsigned_32_bit(spark):
    expected = {-1: None, 0: 0, 2**32 - 1: 2**32 - 1, 2**32: None}
    assert apply_column_function(spark, times.epoch_time, expected, "long") == expected


def test_local_hour_repeats_when_dst_ends(large_network_spark):
    expected = {
        1730617200 + 3600 * step: hour for step, hour in enumerate([0, 1, 1, 2])
    }
    assert (
        apply_column_function(large_network_spark, times.local_hour, expected, "long")
        == expected
    )


def test_floor_divide_rounds_toward_negative_infinity(spark):
    expected = {-301: -2, -300: -1, -1: -1, 0: 0, 299: 0, 300 * 2**53 + 300: 2**53 + 1}
    assert (
        apply_column_function(
            spark, lambda value: times.floor_divide(value, 300), expected, "long"
        )
        == expected
    )


def test_speed_band_lower_bound_is_inclusive(spark):
    expected = {0.0: 0, 29.9: 0, 30.0: 1, 40.0: 2, 50.0: 3, 59.9: 3, 60.0: 4}
    assert apply_column_function(spark, speed_band, expected, "double") == expected


def test_percentile_rank_avoids_floating_point_error(spark):
    assert apply_column_function(
        spark, lambda n: percentile_rank(n, 7), [1, 100, 101], "long"
    ) == {1: 1, 100: 7, 101: 8}


def test_distance_matches_geodesic_worldwide(spark):
    rng = Random(3)
    starts = [
        (rng.uniform(-89, 89), rng.choice([179.99, rng.uniform(-180, 180)]))
        for _ in range(500)
    ]
    pairs = [
        (*start, start[0] + rng.uniform(-0.1, 0.1), start[1] + rng.uniform(-0.1, 0.1))
        for start in starts
    ]
    miles = geo.distance_miles(
        geo.position(col("a"), col("b")), geo.position(col("c"), col("d"))
    )
    for *pair, actual in (
        make_df(spark, pairs, "a double, b double, c double, d double")
        .select("*", miles)
        .collect()
    ):
        assert actual == pytest.approx(geodesic_miles(pair[:2], pair[2:]), abs=1e-7)


def test_vector_layout_offsets_are_backward_compatible():
    assert vector.VECTOR_SIZE == 55
    offsets = {
        block.column: vector.positions(block.column)[0]
        for block in vector.VECTOR_LAYOUT
    }
    assert list(offsets.values()) == [0, 6, 7, 8, 23, 24, 31]


def test_vector_encode_decode_round_trip(spark):
    rows = [
        tuple(
            block.labels[step % len(block.labels)] if block.labels else step / 3
            for block in vector.VECTOR_LAYOUT
        )
        for step in range(24)
    ]
    schema = "incident_type string, incident_score double, speed double, condition string, visibility double"
    vectors_df = make_df(spark, rows, f"{schema}, weekday int, hour int").select(
        vector.encode().alias("coefficients")
    )
    assert (
        vectors_df.select(
            [vector.decode(block.column) for block in vector.VECTOR_LAYOUT]
        ).collect()
        == rows
    )
