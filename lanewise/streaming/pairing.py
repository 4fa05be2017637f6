"""Join streaming predictions to measured speeds, buffering a segment's rows together in keyed state.

A stream-stream join would insert, look up and evict each row in the state store individually.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_seconds
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lanewise.functions.times import floor_divide
from lanewise.schemas import DOUBLE, LONG, build_struct
from lanewise.streaming.running import KEY_SECONDS, MILLIS_PER_SECOND

_PAIR_SCHEMA = build_struct(
    segment_id=LONG, second=LONG, prediction=DOUBLE, actual=DOUBLE
)
_BUFFER_DTYPE = np.dtype([("second", "<i8"), ("is_prediction", "?"), ("speed", "<f8")])
_PAIRS_PER_FRAME = 10_000


def pair_speeds(speeds: DataFrame) -> DataFrame:
    """Join predictions to measurements on segment and time, returning ``segment_id, second, prediction, actual``.

    ``speeds`` is a stream of ``segment_id, moment, is_prediction, speed`` with a watermark on ``moment`` and no late
    rows. A pair is emitted as soon as both rows have arrived, and each row is buffered until the watermark passes it.
    """
    second = unix_seconds("moment")
    keyed = speeds.where(col("segment_id").isNotNull()).select(
        "segment_id",
        floor_divide(second, KEY_SECONDS).alias("stretch"),
        second.alias("second"),
        "is_prediction",
        "speed",
        # Timeouts need the watermarked column. Its values are nulled because pandas cannot represent every timestamp.
        lit(None)
        .cast("timestamp")
        .alias("moment", metadata=speeds.schema["moment"].metadata),
    )
    return keyed.groupBy("segment_id", "stretch").applyInPandasWithState(
        _update_pair_state,
        _PAIR_SCHEMA,
        "waiting binary",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )


def _update_pair_state(
    key: tuple, arrivals: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    if state.hasTimedOut:
        state.remove()
        return
    buffered = np.frombuffer(state.get[0] if state.exists else b"", _BUFFER_DTYPE)
    chunks = [
        np.rec.fromarrays(
            [batch[name].to_numpy() for name in _BUFFER_DTYPE.names], _BUFFER_DTYPE
        )
        for batch in arrivals
    ]
    rows = np.concatenate([buffered, *chunks])
    incoming = rows[len(buffered) :]
    unexpired = rows[rows["second"] * MILLIS_PER_SECOND > state.getCurrentWatermarkMs()]
    if len(unexpired):
        state.update((unexpired.tobytes(),))
        state.setTimeoutTimestamp(
            int(unexpired["second"].max()) * MILLIS_PER_SECOND - 1
        )
    else:
        state.remove()
    yield from _iter_matching_pairs(
        key[0], incoming[incoming["is_prediction"]], rows[~rows["is_prediction"]]
    )
    yield from _iter_matching_pairs(
        key[0],
        buffered[buffered["is_prediction"]],
        incoming[~incoming["is_prediction"]],
    )


def _iter_matching_pairs(
    segment_id: int, predicted: np.ndarray, measured: np.ndarray
) -> Iterator[pd.DataFrame]:
    """Yield all pairs that match on ``second`` in bounded chunks, since one timestamp can have very many matches."""
    measured = measured[np.argsort(measured["second"])]
    lower, upper = (
        np.searchsorted(measured["second"], predicted["second"], side)
        for side in ("left", "right")
    )
    end_offsets = np.cumsum(upper - lower)
    n_pairs = int(np.sum(upper - lower))
    for start in range(0, n_pairs, _PAIRS_PER_FRAME):
        pair_idx = np.arange(start, min(start + _PAIRS_PER_FRAME, n_pairs))
        prediction_idx = np.searchsorted(end_offsets, pair_idx, "right")
        left = predicted[prediction_idx]
        right = measured[upper[prediction_idx] - end_offsets[prediction_idx] + pair_idx]
        yield pd.DataFrame(
            {
                "segment_id": segment_id,
                "second": left["second"],
                "prediction": left["speed"],
                "actual": right["speed"],
            }
        )
