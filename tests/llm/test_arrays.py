import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from lanewise.llm import arrays


@given(
    st.lists(st.lists(st.sampled_from(b"\x00ab"), min_size=1, max_size=20).map(bytes))
)
def test_span_hashes_match_iff_bytes_are_equal(spans):
    data, offsets = arrays.flatten_bytes(pa.array(spans, pa.binary()))
    hashes = arrays.span_hashes(data, offsets[:-1], offsets[1:]).tolist()
    assert len(set(zip(spans, hashes))) == len(set(spans)) == len(set(hashes))


@given(st.lists(st.integers(0, 1), max_size=60), st.integers(1, 13))
def test_window_hashes_match_iff_symbols_are_equal(symbols, width):
    hashes = arrays.window_hashes(
        arrays.mix64(np.array(symbols, np.uint64)), width
    ).tolist()
    windows = [
        tuple(symbols[start : start + width])
        for start in range(len(symbols) - width + 1)
    ]
    assert len(hashes) == len(windows)
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))


@given(st.lists(st.integers(0, 9)).map(sorted), st.integers(1, 7), st.integers(1, 7))
def test_rebatch_by_group_preserves_rows_and_never_splits_groups(
    keys, batch_size, limit
):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    keys_by_batch = [
        batch["key"].to_pylist()
        for batch in arrays.rebatch_by_group(
            batches, "key", lambda rows: [1] * len(rows), limit
        )
    ]
    assert sum(keys_by_batch, []) == keys
    assert all(
        prev[-1] != curr[0] for prev, curr in zip(keys_by_batch, keys_by_batch[1:])
    )


def test_flatten_code_points_handles_slices_and_nulls():
    texts = pa.array(["skipped", "é😀", None, "b"])[1:]
    code_points, offsets = arrays.flatten_code_points(texts)
    assert ("".join(map(chr, code_points)), offsets.tolist()) == ("é😀b", [0, 2, 2, 3])
