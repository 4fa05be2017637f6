import hashlib
import random
import struct
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard
from pyspark.sql.functions import col, length

from lanewise.llm.queries import archived_pages
from lanewise.llm.warc import (
    ArchiveOptions,
    read_archives,
    resolve_revisits,
    write_archives,
)
from lanewise.llm.warc_format import read_records
from tests.comparing import assert_same_rows, data_folder
from tests.llm.corpus import (
    assert_query_matches_sql,
    generate_text,
    table,
    with_clashing_columns,
)

PAGES_SCHEMA = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
NOON = datetime(2024, 11, 5, 12, tzinfo=UTC)


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("crawl") / "archives"
    pages_df = spark.read.parquet(f"{data_folder('sf0.01')}/pages.parquet")
    write_archives(
        pages_df,
        str(archive_dir),
        NOON,
        ArchiveOptions(file_bytes=100_000, dictionary_bytes=2**14),
    )
    return archive_dir


def test_query_matches_sql(spark):
    assert_query_matches_sql(spark, archived_pages, data_folder("sf0.01"), "pages")


def test_query_with_revisits_matches_python_reference(spark, tmp_path):
    rng = random.Random(0)
    bodies = [
        None,
        "",
        "x" * 999,
        "é" * 500,
        *(generate_text(seed, rng.choice([20, 400])) for seed in range(60)),
    ]
    rows = [
        (page_id, f"x://{page_id}", rng.choice(bodies))
        for page_id in rng.sample(range(-200, 200), 150)
    ]
    table(spark, PAGES_SCHEMA, rows).write.parquet(str(tmp_path / "pages.parquet"))
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        latest_id = max(
            other_id for other_id, _, other_html in rows if other_html == html
        )
        type_and_ref = (
            ("revisit", latest_id)
            if len(payload) >= 1000 and page_id != latest_id
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    assert_same_rows(archived_pages(spark, str(tmp_path)), expected)


def test_each_record_decompresses_independently_with_embedded_dictionary(
    spark, archives
):
    records = read_archives(spark, str(archives)).collect()
    assert (
        len({record.file for record in records})
        == len(list(archives.glob("*.warc.zst")))
        > 1
    )
    size_without_dictionary = 0
    for record in records:
        content = (archives / Path(record.file).name).read_bytes()
        magic, size = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + size])
        )
        frame = content[record.offset : record.offset + record.length]
        decompressed = zstandard.ZstdDecompressor(dict_data=dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert (
            magic == 0x184D2A5D
            and zstandard.get_frame_parameters(frame).dict_id
            == dictionary.dict_id()
            != 0
        )
        assert decompressed.startswith(b"WARC/1.1\r\n") and decompressed.endswith(
            record.payload + b"\r\n\r\n"
        )
        assert b"WARC-Date: 2024-11-05T12:00:00Z\r\n" in decompressed
        size_without_dictionary += len(zstandard.compress(decompressed, 6))
    assert sum(record.length for record in records) < 0.8 * size_without_dictionary


def test_rejects_truncated_file(archives):
    content = next(archives.glob("*.warc.zst")).read_bytes()
    with pytest.raises(ValueError, match="ends inside"):
        list(read_records(memoryview(content[:-40])))


def test_edge_case_pages_and_revisits_round_trip(large_network_spark, tmp_path):
    at_threshold = "é" * 500
    below_threshold = "x" * 999
    long_html = generate_text(0, 500_000)
    # Synthetic payload that mimics the boundary between two WARC records.
    fake_boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"
    rows = [
        (1, "x://a", at_threshold),
        (9, "x://b", at_threshold),
        (9, "x://b", at_threshold),
        (None, None, at_threshold),
        (2, "", below_threshold),
    ]
    rows += [
        (3, "x://é\r\nPage-ID: 7", below_threshold),
        (4, "x://c", None),
        (5, "x://c", ""),
        (6, "x://d", fake_boundary),
        (7, "x://e", long_html),
    ]
    write_archives(
        with_clashing_columns(table(large_network_spark, PAGES_SCHEMA, rows)),
        str(tmp_path / "crawl"),
        NOON,
    )
    records_df = read_archives(large_network_spark, str(tmp_path / "crawl"))
    expected = [
        (1, "x://a", "revisit", 9, at_threshold),
        (None, None, "revisit", 9, at_threshold),
        *[(9, "x://b", "response", None, at_threshold)] * 2,
        (2, None, "response", None, below_threshold),
        (3, "x://%C3%A9%0D%0APage-ID:%207", "response", None, below_threshold),
        (4, "x://c", "response", None, ""),
        (5, "x://c", "response", None, ""),
        (6, "x://d", "response", None, fake_boundary),
        (7, "x://e", "response", None, long_html),
    ]
    assert_same_rows(
        resolve_revisits(records_df, html=col("payload").cast("string")), expected
    )
    assert records_df.filter(
        "record_type = 'revisit' AND payload IS NOT NULL"
    ).isEmpty()


@pytest.mark.parametrize("n_pages", [0, 1, 8])
def test_tables_too_small_for_dictionary_training(spark, tmp_path, n_pages):
    write_archives(
        table(spark, PAGES_SCHEMA, [(None,)] * n_pages), str(tmp_path / "crawl"), NOON
    )
    assert (
        resolve_revisits(
            read_archives(spark, str(tmp_path / "crawl")), size=length("payload")
        ).count()
        == n_pages
    )
    contents = [file.read_bytes() for file in tmp_path.glob("crawl/*.warc.zst")]
    assert all(
        content.startswith(struct.pack("<I", 0x184D2A5D))
        for content in contents
        if content
    )
