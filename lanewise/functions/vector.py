"""Feature vector layout, assembly from named columns, and linear scoring.

Wide expressions take column names and are built as SQL strings, which Spark parses in a single call.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get

from lanewise.config import INCIDENT_TYPES, NO_INCIDENT, WEATHER_CONDITIONS


@dataclass(frozen=True)
class FeatureBlock:
    """A slice of the feature vector: one numeric value, or a one-hot encoding of ``column`` if ``labels`` is set."""

    column: str
    labels: Sequence[str | int] = ()
    prefix: str = ""

    @property
    def feature_names(self) -> list[str]:
        return [f"{self.prefix or self.column}_{label}" for label in self.labels] or [
            self.column
        ]


VECTOR_LAYOUT = (
    FeatureBlock("incident_type", (*INCIDENT_TYPES, NO_INCIDENT), prefix="type"),
    FeatureBlock("incident_score"),
    FeatureBlock("speed"),
    FeatureBlock("condition", WEATHER_CONDITIONS),
    FeatureBlock("visibility"),
    FeatureBlock("weekday", range(7)),
    FeatureBlock("hour", range(24)),
)
FEATURE_NAMES = tuple(name for block in VECTOR_LAYOUT for name in block.feature_names)
VECTOR_SIZE = len(FEATURE_NAMES)
_BLOCKS_BY_COLUMN = {block.column: block for block in VECTOR_LAYOUT}


def positions(column: str) -> list[int]:
    """Return the zero-based vector indices of the feature block for ``column``."""
    return [
        FEATURE_NAMES.index(name) for name in _BLOCKS_BY_COLUMN[column].feature_names
    ]


def _one_hot(block: FeatureBlock) -> list[str]:
    return [f"{block.column} = {label!r}" for label in block.labels]


def encode() -> Column:
    """Assemble the feature vector from one input column per block."""
    feature_exprs = [
        f"double({expr})"
        for block in VECTOR_LAYOUT
        for expr in _one_hot(block) or [block.column]
    ]
    return F.expr(f"array({', '.join(feature_exprs)})")


def decode(column: str, vector_col: str = "coefficients") -> Column:
    """Decode one feature block, returning null if the vector is too short or the one-hot encoding is invalid."""
    labels = _BLOCKS_BY_COLUMN[column].labels
    offset = positions(column)[0]
    if not labels:
        return get(vector_col, offset)
    encodings = [
        ", ".join("1D" if other == label else "0D" for other in labels)
        for label in labels
    ]
    map_entries = ", ".join(
        f"array({encoding}), {label!r}"
        for encoding, label in zip(encodings, labels, strict=True)
    )
    return F.expr(
        f"try_element_at(map({map_entries}), slice({vector_col}, {offset + 1}, {len(labels)}))"
    )


def linear_score(weights: Sequence[float], vector_col: str = "coefficients") -> Column:
    """Compute the dot product of a vector and ``weights``, unrolled so that Spark can use codegen."""
    products = [
        f"get({vector_col}, {index}) * {float(weight)!r}D"
        for index, weight in enumerate(weights)
    ]
    return F.expr(" + ".join(products) or "0D")
