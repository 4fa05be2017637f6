import math
import os
import random
import zlib
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lanewise.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    pack_documents,
    pack_pieces,
    token_pieces,
)
from lanewise.llm.queries import packed_sequences
from lanewise.llm.tokens import Encoder, default_tokenizer_path
from tests.comparing import assert_same_rows, data_folder
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    load_sample_table,
    with_clashing_columns,
)


def reference_packed_chunks(rows, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    chunks = []
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk_ids = ids[start : start + capacity]
            chunks.append(
                (doc_id, chunk_index, start, len(chunk_ids), chunk_ids.tobytes())
            )
    return chunks


def count_contiguous_sequences(packed_rows: list, capacity: int) -> int:
    sorted_chunks = sorted(
        (row.sequence_id, row.offset, row.length) for row in packed_rows
    )
    sequences = [
        list(chunks) for _, chunks in groupby(sorted_chunks, lambda chunk: chunk[0])
    ]
    for chunks in sequences:
        *offsets, total = accumulate((length for *_, length in chunks), initial=0)
        assert offsets == [offset for _, offset, _ in chunks] and total <= capacity
    return len(sequences)


@given(st.lists(st.integers(1, 12), min_size=20), st.integers(1, 4))
def test_bitset_packer_matches_linear_scan_of_open_bins(lengths, max_open):
    packer = BestFitPacker(12, max_open)
    open_loads = []
    for length in lengths:
        load = max((load for load in open_loads if load + length <= 12), default=0)
        if load or (length < 12 and len(open_loads) == max_open):
            open_loads.remove(load or max(open_loads))
        if load + length < 12:
            open_loads.append(load + length)
        assert (
            packer.place(length)[1] == load
            and packer.n_open == len(open_loads) <= max_open
        )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_under_cache_eviction(name):
    path = f"{os.environ['TOKENIZER_DIR']}/{name}"
    rng = random.Random(0)
    fragments = [
        *"aA sSÉéßÿİΣς.,!*'1\t\n\x0b\x1c\x00\x85\u00a0\u0301\u030cJ日😀×ª",
        "'ll",
        "<|endoftext|>",
        " ",
        " ",
        "The",
    ]
    encoder = Encoder(path, remembered_words=2000)
    tokenizer = Tokenizer.from_file(path)
    for _ in range(12):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(400)
        ]
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts[1:], add_special_tokens=False)
        ]
        assert encoder.encode(pa.array(texts)[1:]).to_pylist() == expected


def test_query_packs_all_tokens_into_near_minimal_sequence_count(spark):
    packed_rows = packed_sequences(spark, data_folder("sf0.01")).collect()
    expected = reference_packed_chunks(
        [tuple(row.values()) for row in load_sample_table("documents")], 2048
    )
    assert_same_rows(
        [row[:5] for row in packed_rows],
        [(*metadata, zlib.crc32(ids)) for *metadata, ids in expected],
    )
    assert (
        count_contiguous_sequences(packed_rows, 2048)
        <= math.ceil(sum(row.length for row in packed_rows) / 2048) + 2
    )


def test_edge_case_rows_round_trip_across_multiple_streams(spark):
    rows = make_edge_case_rows(20_000)
    chunks_df = with_clashing_columns(documents(spark, rows)).transform(
        token_pieces, capacity=100
    )
    chunks_df = chunks_df.withColumns(
        {
            name: chunks_df["piece"]
            for name in ("row", "stream", "offset", "sequence_id")
        }
    )
    packed_df = pack_pieces(
        chunks_df, capacity=100, open_sequences=2, pieces_per_stream=200
    )
    packed_rows = packed_df.collect()
    assert_same_rows(
        [row[:5] for row in packed_rows], reference_packed_chunks(rows, 100)
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert count_contiguous_sequences(packed_rows, 100) == len(sequences)
    assert all(
        sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)]
        == row.ids
        for row in packed_rows
    )


def test_empty_table_and_oversized_chunk(spark):
    assert pack_documents(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        BestFitPacker(8, 2).place(9)
