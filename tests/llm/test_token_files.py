import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lanewise.llm.queries import stored_token_ids
from lanewise.llm.token_files import (
    validate_token_files,
    rank_ids_by_frequency,
    read_token_files,
    write_token_files,
)
from lanewise.llm.token_format import (
    CorruptTokenFileError,
    TokenFile,
    decode_numbers,
    encode_numbers,
)
from lanewise.llm.tokens import BYTE_LEVEL_TOKENIZER, Encoder, default_tokenizer_path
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
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_path(BYTE_LEVEL_TOKENIZER))


@pytest.fixture(scope="module")
def forgetful_encoder():
    return Encoder(default_tokenizer_path(BYTE_LEVEL_TOKENIZER), remembered_words=50)


def reference_token_bytes(tokenizer: Tokenizer, text: str | None) -> bytes:
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    ).tobytes()


def test_control_bytes_precede_data_bytes():
    encoded = encode_numbers(np.array([1, 0x0203, 0x040506, 0x0708090A, 0x0B0C]))
    assert encoded == bytes(
        [0b11_10_01_00, 0b00_00_00_01, 1, 3, 2, 6, 5, 4, 10, 9, 8, 7, 12, 11, 0, 0, 0]
    )


@given(
    st.lists(
        st.integers(0, 32).flatmap(lambda bits: st.integers(2**bits // 2, 2**bits - 1))
    )
)
def test_number_encoding_round_trips(numbers):
    content = np.frombuffer(
        encode_numbers(np.array(numbers, np.uint32)) + b"rest", np.uint8
    )
    decoded, rest = decode_numbers(content, len(numbers))
    assert (decoded.tolist(), rest.tobytes()) == (numbers, b"rest")


@given(texts=st.lists(EDGE_CASE_TEXTS, max_size=8))
def test_per_word_encoding_matches_tokenizer(tokenizer, forgetful_encoder, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        forgetful_encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist()
        == expected
    )


def test_edge_case_rows_round_trip_sorted_by_id_across_files(
    spark, tokenizer, tmp_path
):
    rows = [
        *make_edge_case_rows(),
        *((100 - i, generate_text(i, 40)) for i in range(80)),
        (7, "end <|endoftext|> on"),
    ]
    write_token_files(
        with_clashing_columns(documents(spark, rows)),
        str(tmp_path / "ids"),
        tokens_per_file=500,
    )
    stored_rows = (
        read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    )

    assert Counter((row.doc_id, bytes(row.ids)) for row in stored_rows) == Counter(
        (doc_id, reference_token_bytes(tokenizer, text)) for doc_id, text, *_ in rows
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in stored_rows] == list(
        accumulate((len(row.ids) // 4 for row in stored_rows[:-1]), initial=0)
    )
    files = [
        TokenFile.parse(path.read_bytes())
        for path in sorted(tmp_path.glob("ids/*/part-*"))
    ]
    assert len(files) > 16 and all(file.lengths[:-1].sum() < 500 for file in files)
    assert b"".join(file.ids.tobytes() for file in files) == b"".join(
        row.ids for row in stored_rows
    )


def test_ids_are_ranked_by_corpus_frequency_and_frequent_ids_use_one_byte(
    spark, tmp_path
):
    write_token_files(
        documents(spark, ((i, generate_text(i, 2000)) for i in range(40))),
        str(tmp_path / "ids"),
    )
    stored_df = read_token_files(spark, str(tmp_path / "ids"))
    counts = Counter(
        np.frombuffer(b"".join(row.ids for row in stored_df.collect()), "<u4").tolist()
    )
    assert rank_ids_by_frequency(stored_df).tolist() == sorted(
        counts, key=lambda token: (-counts[token], token)
    )
    assert (
        sum(path.stat().st_size for path in tmp_path.glob("ids/*/part-*"))
        < 1.4 * counts.total()
    )


def test_empty_table_round_trips(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path / "ids"))
    assert read_token_files(spark, str(tmp_path / "ids")).collect() == []
    assert validate_token_files(spark, str(tmp_path / "ids")) == 0


@pytest.fixture
def small_files(spark, tmp_path) -> list[Path]:
    docs_df = documents(spark, ((i, generate_text(i, 40)) for i in range(60)))
    write_token_files(docs_df, str(tmp_path / "ids"), tokens_per_file=300)
    return sorted(tmp_path.glob("ids/*/part-*"))


def test_range_read_returns_overlapping_documents_and_prunes_other_files(
    spark, small_files, tmp_path
):
    all_rows = read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    for file in (small_files[0], small_files[-1]):
        file.write_bytes(b"garbled on purpose")
    start = all_rows[20].start
    end = all_rows[40].start
    expected_by_span = {
        (start, end): all_rows[20:40],
        (start - 1, end + 1): all_rows[19:41],
        (end + 1, end + 1): [],
    }
    for span, expected in expected_by_span.items():
        assert (
            read_token_files(spark, str(tmp_path / "ids"), span)
            .orderBy("start")
            .collect()
            == expected
        )


def test_validation_detects_missing_files_duplicate_files_and_incomplete_writes(
    spark, small_files, tmp_path
):
    output_dir = str(tmp_path / "ids")
    last_file = TokenFile.parse(small_files[-1].read_bytes())
    assert validate_token_files(spark, output_dir) == last_file.start + len(
        last_file.ids
    )
    small_files[-1].unlink()
    with pytest.raises(CorruptTokenFileError, match=f"at token {last_file.start}$"):
        validate_token_files(spark, output_dir)
    small_files[0].with_name("copy").write_bytes(small_files[0].read_bytes())
    with pytest.raises(CorruptTokenFileError, match="at token 0$"):
        validate_token_files(spark, output_dir)
    with pytest.raises(CorruptTokenFileError, match="never finished"):
        validate_token_files(spark, str(tmp_path))


def test_rejects_corrupt_files(spark, tmp_path: Path):
    content = TokenFile(0, pa.array([1]), np.array([2]), np.array([9, 2])).serialize(
        np.array([2, 9])
    )
    for corrupted in (b"", content[:-3], content[:45] + b"\xff" + content[46:]):
        with pytest.raises(CorruptTokenFileError):
            TokenFile.parse(corrupted)
    (tmp_path / "cut").write_bytes(content[:-3])
    with pytest.raises(Exception, match="cut: not a whole token file"):
        read_token_files(spark, str(tmp_path)).collect()


def test_query_matches_reference_tokenization(spark, tokenizer):
    expected, start = [], 0
    for row in sorted(load_sample_table("documents"), key=lambda row: row["doc_id"]):
        ids = reference_token_bytes(tokenizer, row["text"])
        expected.append((row["doc_id"], start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert_same_rows(stored_token_ids(spark, data_folder("sf0.01")), expected)
