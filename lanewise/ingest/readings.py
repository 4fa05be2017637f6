"""Parse detector CSV lines: twelve station cells followed by five cells per lane, for any number of lanes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    forall,
    get,
    greatest,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType, StructType

from lanewise.config import MICROS
from lanewise.functions.common import first_failed_check
from lanewise.functions.times import reading_time
from lanewise.operators.frames import with_expensive_column
from lanewise.schemas import BOOLEAN, DOUBLE, LANE, LONG, STATION_TOTALS, TEXT

_STATION_CELLS = len(STATION_TOTALS)
_LANE_CELLS = len(LANE)


def _digits_below_pattern(limit: int) -> str:
    """Build a regex for unsigned integers below ``limit``: fewer digits, or a smaller digit after a common prefix."""
    digits = str(limit)
    same_length_patterns = [
        rf"{digits[:index]}[0-{int(digit) - 1}]\d{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    ]
    return rf"0*(?:\d{{1,{len(digits) - 1}}}+|{'|'.join(same_length_patterns)})(?!\d)"


# Valid cell patterns by data type. Numbers may be missing or surrounded by spaces.
_INTEGER_PATTERN = rf"(?: *+{_digits_below_pattern(2**32)} *+)?+"
_DECIMAL_PATTERN = r"(?: *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+)?+"
_CELL_PATTERNS = {
    TEXT: "[^,]*+",
    LONG: _INTEGER_PATTERN,
    BOOLEAN: _INTEGER_PATTERN,
    DOUBLE: _DECIMAL_PATTERN,
}

# A lane with an empty samples cell and an observed flag of 0 is padding, so its other cells are ignored.
_PADDING_LANE_PATTERN = r",[^,]*+,[^,]*+,[^,]*+, *+0++ *+"


def _cells_pattern(schema: StructType) -> str:
    return ",".join(_CELL_PATTERNS[field.dataType] for field in schema)


# Validates all numbers in a line in a single pass. An incomplete trailing lane is allowed.
_VALID_LINE_PATTERN = (
    rf"\A{_cells_pattern(STATION_TOTALS)}"
    rf"(?:,(?:{_PADDING_LANE_PATTERN}(?![^,])|{_cells_pattern(LANE)}(?![^,])))*+"
    rf"(?:,[^,]*+){{0,{_LANE_CELLS - 1}}}\z"
)


def parse_cell(cell: Column, data_type: DataType) -> Column:
    """Cast a cell to ``data_type``. Text is unchanged, empty numbers are null, and only the integer 1 is true."""
    if data_type == TEXT:
        return cell
    if data_type == BOOLEAN:
        return parse_cell(cell, LONG).eqNullSafe(1)
    return when(cell != "", cell.try_cast(data_type))


def _lane_cell(cells: Column, lane_index: Column, field_name: str) -> Column:
    """Return the named cell of the lane at zero-based ``lane_index``, or null if it is past the end of the line."""
    return get(
        cells,
        lane_index * _LANE_CELLS + (_STATION_CELLS + LANE.names.index(field_name)),
    )


def drop_empty_lanes(cells: Column) -> Column:
    """Return the indices of the complete, non-padding lanes in a split line."""

    def is_populated(lane_index: Column) -> Column:
        samples = _lane_cell(cells, lane_index, "samples")
        observed = _lane_cell(cells, lane_index, "observed")
        is_padding = (samples == "") & parse_cell(observed, LONG).eqNullSafe(0)
        return observed.isNotNull() & ~is_padding

    n_lanes = ((size(cells) - _STATION_CELLS) / _LANE_CELLS).cast("int")
    return F.filter(sequence(lit(0), greatest(n_lanes - 1, lit(0))), is_populated)


def nest_lanes(cells: Column) -> Column:
    """Parse the complete, non-padding lanes of a split line into an array of structs."""

    def parse_lane(lane_index: Column) -> Column:
        return struct(
            *[
                parse_cell(_lane_cell(cells, lane_index, f.name), f.dataType).alias(
                    f.name
                )
                for f in LANE
            ]
        )

    return transform(drop_empty_lanes(cells), parse_lane)


def _is_finite(values: Column | DataFrame, schema: StructType) -> Column:
    """Check that no double field in a row or struct overflowed to infinity."""
    magnitudes = [
        F.abs(values[field.name]) for field in schema if field.dataType == DOUBLE
    ]
    return greatest(lit(0.0), *magnitudes) < float("inf")


def decode_readings(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into reading columns and add a rejection ``reason``, which is null for valid lines.

    Readings loaded from files use their event time as ``publish_time``.
    """
    cells = col("cells")
    totals = {
        field.name: parse_cell(get(cells, index), field.dataType)
        for index, field in enumerate(STATION_TOTALS)
    }
    totals["station_length"] = coalesce(totals["station_length"], lit(0.0))
    parsed_df = lines.withColumn("cells", split("line", ",")).select(
        *lines.columns,
        *[value.alias(name) for name, value in totals.items()],
        nest_lanes(cells).alias("lanes"),
        (reading_time(totals["time"]) * MICROS).alias("publish_time"),
        size(cells).alias("n_cells"),
    )
    all_finite = _is_finite(parsed_df, STATION_TOTALS) & forall(
        "lanes", lambda lane: _is_finite(lane, LANE)
    )
    reason = first_failed_check(
        too_few_cells=col("n_cells") >= _STATION_CELLS,
        invalid_time=col("publish_time").isNotNull(),
        bad_number=col("line").rlike(_VALID_LINE_PATTERN) & all_finite,
    )
    return with_expensive_column(parsed_df, "reason", reason).drop("n_cells")


def nullify_defaults(readings: DataFrame) -> DataFrame:
    """Convert readings to the legacy archive format, which stores zero, empty and false values as null."""
    defaults = {TEXT: "", LONG: 0, DOUBLE: 0.0, BOOLEAN: False}

    def null_if_default(value: Column, data_type: DataType) -> Column:
        return when(value != defaults[data_type], value)

    def nullify_lane_defaults(lane: Column) -> Column:
        fields = [
            null_if_default(lane[field.name], field.dataType).alias(field.name)
            for field in LANE
        ]
        return when(lane.isNotNull(), struct(*fields))

    totals = {
        field.name: null_if_default(col(field.name), field.dataType)
        for field in STATION_TOTALS
    }
    return readings.withColumns(
        {
            **totals,
            "lanes": coalesce(transform("lanes", nullify_lane_defaults), array()),
        }
    )
