import hashlib
import re
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lanewise.llm import arrays
from lanewise.llm.alignment import (
    align_tokens,
    count_links,
    describe_alignments,
    list_groups,
    merge_in_lockstep,
)
from lanewise.llm.queries import token_alignments
from lanewise.llm.spellings import SENTENCEPIECE_TOKENIZER, Speller, TokenizedTexts
from lanewise.llm.tokens import BYTE_LEVEL_TOKENIZER, default_tokenizer_path
from tests.comparing import assert_same_rows, data_folder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_table,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def plain_groups():
    """Return a reference aligner that splits a text at shared token boundaries into pairs of token ID lists."""
    tokenizer = Tokenizer.from_file(default_tokenizer_path(BYTE_LEVEL_TOKENIZER))
    tokenizer.encode_special_tokens = True
    model = SentencePieceProcessor(
        model_file=default_tokenizer_path(SENTENCEPIECE_TOKENIZER)
    )

    def piece_to_bytes(piece: str) -> bytes:
        return (
            bytes([int(piece[3:5], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )

    def align_text(text: str | None) -> list[tuple[list[int], list[int]]]:
        pieces = [
            piece_to_bytes(piece) for piece in model.encode(text or "", out_type=str)
        ]
        if not text or b"".join(pieces) != f" {text}".encode():
            return []
        a_encoding = tokenizer.encode(f" {text}", add_special_tokens=False)
        b_ids = model.encode(text)
        a_ids = a_encoding.ids
        tokens_by_side = (a_encoding.tokens, pieces)
        a_index, b_index = (
            {end: n for n, end in enumerate(accumulate(map(len, side), initial=0))}
            for side in tokens_by_side
        )
        spans = pairwise(sorted(a_index.keys() & b_index.keys()))
        return [
            (a_ids[a_index[start] : a_index[end]], b_ids[b_index[start] : b_index[end]])
            for start, end in spans
        ]

    return align_text


@pytest.fixture(scope="module")
def piece_model():
    return SentencePieceProcessor(
        model_file=default_tokenizer_path(SENTENCEPIECE_TOKENIZER)
    )


@pytest.fixture(scope="module")
def spellers():
    return [
        Speller.load(default_tokenizer_path(name))
        for name in (BYTE_LEVEL_TOKENIZER, SENTENCEPIECE_TOKENIZER)
    ]


def reference_group_summaries(align_text, rows) -> list[tuple]:
    doc_groups = [(doc_id, align_text(text)) for doc_id, text, *_ in rows]
    link_counts = Counter((a[-1], b[-1]) for _, groups in doc_groups for a, b in groups)
    max_counts = {
        b_id: count for (_, b_id), count in reversed(link_counts.most_common())
    }
    summaries = []
    for doc_id, groups in doc_groups:
        links = [(a[-1], b[-1]) for a, b in groups]
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        link_stats = sum(
            link_counts[link] == max_counts[link[1]] for link in links
        ), sum(link_counts[link] for link in links)
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        summaries.append(
            (doc_id, *token_counts, len(groups), len(links), *link_stats, serialized)
        )
    return summaries


@given(
    st.lists(st.lists(st.tuples(st.booleans(), st.booleans()), max_size=30)),
    st.integers(1, 40),
)
def test_lockstep_merge_finds_all_shared_boundaries_for_any_lane_width(
    texts, lane_bytes
):
    def make_tokens(side: int) -> TokenizedTexts:
        end_masks = [
            [
                is_end[side] or position == len(text)
                for position, is_end in enumerate(text, 1)
            ]
            for text in texts
        ]
        end_offsets = (
            np.flatnonzero([is_end for mask in end_masks for is_end in mask]) + 1
        )
        return TokenizedTexts(
            end_offsets,
            arrays.counts_to_offsets(np.array([sum(mask) for mask in end_masks], int)),
            end_offsets,
        )

    a, b = make_tokens(0), make_tokens(1)
    b_index = {end: i for i, end in enumerate(b.ends)}
    assert merge_in_lockstep(a, b, lane_bytes).tolist() == [
        b_index.get(end, -1) for end in a.ends
    ]


@given(texts=st.lists(EDGE_CASE_TEXTS.filter(len), min_size=1, max_size=5))
def test_tokenizers_round_trip_except_for_sentencepiece_space_marker(spellers, texts):
    text_array = pa.array(texts)
    a, b = (
        speller.spells(speller.encode(text_array), text_array).tolist()
        for speller in spellers
    )
    assert all(a) and b == ["▁" not in text for text in texts]


@given(texts=st.lists(EDGE_CASE_TEXTS | st.text(" ▁a\n", max_size=40), max_size=8))
def test_sentencepiece_per_word_encoding_matches_full_text_encoding(
    spellers, piece_model, texts
):
    assert spellers[1].encode(
        pa.array(["skipped", *texts])[1:]
    ).to_pylist() == piece_model.encode(texts)


def test_list_groups_covers_each_text_without_gaps_or_overlaps(spark, plain_groups):
    texts = {
        None: "No id.",
        1: None,
        2: "",
        3: "a▁b",
        4: "日本語 😀  unbelievably\n",
        5: generate_text(5, 3000),
    }
    group_rows = (
        list_groups(align_tokens(documents(spark, texts.items())))
        .orderBy("group")
        .collect()
    )
    for doc_id, text in texts.items():
        doc_rows = [row for row in group_rows if row.doc_id == doc_id]
        assert [(row.group, (row.a_ids, row.b_ids)) for row in doc_rows] == list(
            enumerate(plain_groups(text))
        )
        expected_bytes = f" {text}".encode() if doc_rows else b""
        assert b"".join(row.bytes for row in doc_rows) == expected_bytes
        assert all(expected_bytes[row.start : row.end] == row.bytes for row in doc_rows)


def test_edge_case_rows_match_reference(spark, plain_groups):
    special_texts = [
        "<s> and <|endoftext|> </s>",
        "a▁b",
        "<0x41>",
        " " * 5000,
        "x" * 5000,
        "ﬁ ① 😀😀",
        "a",
        "\n",
    ]
    rows = [*make_edge_case_rows(50_000), *enumerate(special_texts, 10)]
    aligned_df = align_tokens(with_clashing_columns(documents(spark, rows)))
    assert_same_rows(
        describe_alignments(aligned_df, count_links(aligned_df)),
        reference_group_summaries(plain_groups, rows),
    )


def test_empty_table_has_no_links_and_unknown_links_count_as_zero(spark):
    empty_df = align_tokens(documents(spark, []))
    assert (
        describe_alignments(empty_df, count_links(empty_df)).collect()
        == list_groups(empty_df).collect()
        == []
    )
    (row,) = describe_alignments(
        align_tokens(documents(spark, [(1, "the end")])), count_links(empty_df)
    ).collect()
    assert (row.n_links, row.n_best, row.count_sum) == (2, 0, 0)


def test_query_matches_reference(spark, plain_groups):
    rows = [
        (row["doc_id"], row["text"])
        for row in load_sample_table("documents", "sf0.001")
    ]
    expected = [
        (*fields, serialized and hashlib.sha256(serialized.encode()).hexdigest())
        for *fields, serialized in reference_group_summaries(plain_groups, rows)
    ]
    assert_same_rows(token_alignments(spark, data_folder("sf0.001")), expected)
