"""Matching of feed rows to road segments by station, city or distance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, floor

from lanewise.functions import geo
from lanewise.operators.frames import with_expensive_column
from lanewise.operators.network import Network

CELL_COLUMNS = [f"cell_{axis}" for axis in geo.AXES]


def match_readings_to_segments(
    readings: DataFrame,
    network: Network,
    extra_cols: Sequence[str] = (),
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join each reading to every segment that lists its ``station_id``, adding ``weight`` and any ``extra_cols``."""
    bridge = network.stations.select("station_id", "segment_id", "weight", *extra_cols)
    return network.join(readings, bridge, ["station_id"], spread_by=spread_by)


def weather_to_segments(
    reports: DataFrame,
    network: Network,
    extra_cols: Sequence[str] = (),
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join each weather report to every segment whose city exactly matches its ``name``."""
    cities = network.segments.select(
        col("city").alias("name"), "segment_id", *extra_cols
    )
    return network.join(reports, cities, ["name"], spread_by=spread_by)


def match_incidents_to_segments(
    incidents: DataFrame,
    network: Network,
    radius_miles: float,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Join each incident to segments within ``radius_miles`` of its ``latitude`` and ``longitude``, adding ``miles``.

    An equi-join on grid cells finds the candidates, so distances are computed only for nearby segments.
    """
    radius_m = geo.chord_metres(radius_miles)
    position = geo.position(col("latitude"), col("longitude"))
    incident_positions = with_expensive_column(incidents, "position", position)
    segment_positions = network.segments.select(
        "segment_id", *extra_cols, position.alias("site")
    )
    candidates = network.join(
        assign_grid_cell(incident_positions, "position", radius_m),
        explode_neighbour_cells(segment_positions, "site", radius_m),
        CELL_COLUMNS,
        spread_by=incidents.columns,
    )
    with_distance = candidates.withColumn(
        "miles", geo.distance_miles(col("position"), col("site"))
    )
    return with_distance.filter(col("miles") <= radius_miles).drop(
        *CELL_COLUMNS, "position", "site"
    )


def assign_grid_cell(df: DataFrame, position_col: str, radius_m: float) -> DataFrame:
    """Add the grid cell that contains each row's position."""
    return df.withColumns(
        dict(
            zip(
                CELL_COLUMNS,
                geo.grid_cell(col(position_col), _cell_size(radius_m)),
                strict=True,
            )
        )
    )


def explode_neighbour_cells(
    df: DataFrame, position_col: str, radius_m: float
) -> DataFrame:
    """Explode each row into the eight grid cells that cover all points within ``radius_m`` metres of its position.

    When joined to the output of :func:`assign_grid_cell`, every pair within the radius matches exactly once.
    """
    for name, axis in zip(CELL_COLUMNS, geo.AXES, strict=True):
        lower_cell = floor(col(position_col)[axis] / _cell_size(radius_m) - 0.5)
        df = df.withColumn(name, explode(array(lower_cell, lower_cell + 1)))
    return df


def _cell_size(radius_m: float) -> float:
    """Return twice the radius, plus 1 cm so that floating-point error cannot drop a pair exactly at the limit."""
    return 2 * radius_m + 0.01
