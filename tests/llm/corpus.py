"""Small synthetic corpora and shared test helpers."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lanewise.llm.queries import get_reference_sql
from tests.comparing import assert_same_rows, data_folder

DOCUMENTS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}

# Column names the operators use internally, for testing name collisions.
CLASHING_COLUMN_NAMES = """key row found rank kept spans digest draw shard slot size cell count start end offset piece length stream
    sequence_id component tile group words lines contaminated n_words n_tokens host path rule verdict payload""".split()

# Build texts from fragments that exercise token boundaries.
_TEXT_FRAGMENTS = [
    *"aZ9éßàş日😀▁.,!)'-   \n\t\r\x00\x1c\x85\xa0\u2003\u2028\u3000",
    "'s",
    "the",
    "<|endoftext|>",
    "<s>",
]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=40).map(
    "".join
) | st.text(max_size=20)


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ba de fi go ku la me ni or pu ra se ti vo wé zü".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    )


def table(
    spark: SparkSession, columns: dict[str, pa.DataType], rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from rows, filling omitted trailing values with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, DOCUMENTS, rows)


def make_edge_case_rows(long_text_words: int = 200_000) -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long texts, and duplicate rows and IDs."""
    return [
        (1, None, None, None, None),
        (2, "", "en", None, 0),
        (3, " \t\n\x0b\x0c\r", None, "web", 6),
        (4, generate_text(4, long_text_words), "en", "web", -1),
        (5, generate_text(5, 80), "en", "web"),
        (5, generate_text(5, 80), "en", "web"),
        (6, "a " + generate_text(6, 80), "en", "web"),
        (6, "b " + generate_text(7, 80), "en", "web"),
        (None, generate_text(8, 80), "en", "web"),
        (None, None),
        (-(2**63), "日本語 😀 \x00 \u00a0 ß" + generate_text(9, 70), "ja", "web"),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(f"own {name}") for name in [*CLASHING_COLUMN_NAMES, "a.dotted name"]}
    )


def load_sample_table(name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{data_folder(scale)}/{name}.parquet").to_pylist()


def assert_query_matches_sql(
    spark: SparkSession, query, data_dir: str, table_name: str
) -> None:
    connection = duckdb.connect()
    connection.register(table_name, pq.read_table(f"{data_dir}/{table_name}.parquet"))
    actual = query(spark, data_dir).toArrow()
    expected = connection.sql(get_reference_sql(query.__name__)).to_arrow_table()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "InPandas", "InArrow"))
