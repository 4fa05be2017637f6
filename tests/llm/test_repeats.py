import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lanewise.llm.queries import repeated_substrings
from lanewise.llm.repeats import remove_repeated_substrings
from lanewise.llm.suffix_array import build_suffix_array
from tests.comparing import assert_same_rows, data_folder
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_table,
    with_clashing_columns,
)


def reference_repeats(texts: dict[int, str | None], min_length: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = b"x" * min_length
            seen.add(data[start : start + min_length])
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        rows.append(
            (
                doc_id,
                len(data),
                [m.span() for m in re.finditer(b"x+", duplicate_mask)],
                deduplicated,
            )
        )
    return rows


@given(
    st.sampled_from([0, 1, 3, 255, 2**40]).flatmap(
        lambda max_value: st.lists(st.integers(0, max_value), max_size=80)
    ),
    st.integers(1, 4),
)
def test_suffix_array_sorts_all_suffixes(pattern, n_repeats):
    symbols = pattern * n_repeats
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


def test_query_matches_brute_force(spark):
    expected = reference_repeats(
        {row["doc_id"]: row["text"] for row in load_sample_table("documents")}, 100
    )
    digests = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in expected
    ]
    assert_same_rows(repeated_substrings(spark, data_folder("sf0.01")), digests)


@pytest.mark.parametrize(("length", "shard_bytes"), [(100, 2**20), (100, 300), (7, 50)])
def test_overlapping_and_frequent_repeats_match_brute_force(
    large_network_spark, length, shard_bytes
):
    rng = random.Random(length)
    source = generate_text(0, 120) + "ab" * 120 + "z" * 150
    texts = {
        doc_id: f"{generate_text(doc_id, 5)} {source[:220]} {generate_text(-doc_id - 1, 3)}"
        for doc_id in range(0, 180, 3)
    }
    for doc_id in range(1, 180, 3):
        starts = [rng.randrange(len(source)) for _ in range(3)]
        texts[doc_id] = "".join(
            source[start : start + rng.choice([40, 95, 99, 100, 101, 260])]
            for start in starts
        )
    texts |= {
        500: "q" * 100,
        501: "r" * 101,
        502: generate_text(1, 30_000) * 2,
        503: "s" * 99,
        504: "s" * 99,
    }
    assert_same_rows(
        remove_repeated_substrings(
            documents(large_network_spark, texts.items()), length, shard_bytes
        ),
        reference_repeats(texts, length),
    )


def test_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (None, generate_text(5, 80)),
        (7, generate_text(6, 80)),
        (8, generate_text(7, 80)),
    ]
    null_id_texts = [
        (text or "").encode() for doc_id, text, *_ in rows if doc_id is None
    ]
    expected = reference_repeats(
        {doc_id: text for doc_id, text, *_ in rows if doc_id is not None}, 100
    )
    result_df = remove_repeated_substrings(
        with_clashing_columns(documents(spark, rows))
    )
    assert_same_rows(
        result_df, expected + [(None, len(text), [], text) for text in null_id_texts]
    )


def test_empty_table(spark):
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()
