"""Compare every query expressible in plain SQL with its reference statement, on regular and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import lanewise.queries
from lanewise.queries.statements import load_statements
from tests.awkward_data import write_edge_case_tables
from tests.comparing import assert_matches_sql, data_folder

QUERIES = lanewise.queries.find_queries()
UNTIMED_STATEMENTS = load_statements(
    Path(lanewise.queries.__file__).parent / "sql" / "untimed"
)
# These queries add publish metadata that depends on how they were run, so their reference SQL omits those columns.
PUBLISH_METADATA_STATEMENT_NAMES = UNTIMED_STATEMENTS.keys() - load_statements().keys()
PUBLISH_METADATA_CHECKS = {
    "publish_time": "count(publish_time) = count(*)",
    "message_id": "count(DISTINCT message_id) = count(*)",
    "revision": "min(revision) = 1",
}


def check(spark, folder: str, name: str) -> None:
    result = QUERIES[name](spark, folder)
    if name in PUBLISH_METADATA_STATEMENT_NAMES:
        assert all(
            result.selectExpr(
                [
                    PUBLISH_METADATA_CHECKS[column]
                    for column in result.columns
                    if column in PUBLISH_METADATA_CHECKS
                ]
            ).first()
        )
        if "revision" in result.columns and folder == data_folder("sf0.01"):
            assert not result.filter("revision >= 3").isEmpty()
        result = result.drop(*PUBLISH_METADATA_CHECKS)
    assert_matches_sql(result, UNTIMED_STATEMENTS[name], folder)


@pytest.fixture(scope="module")
def checks(request, spark, large_network_spark, tmp_path_factory):
    """Yield futures for the selected checks, run concurrently because planning dominates small queries' runtime."""
    scenarios = {
        "ordinary": (spark, data_folder("sf0.01")),
        "awkward": (
            large_network_spark,
            write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
        ),
    }
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (params["name"], params["tables"]): pool.submit(
                check, *scenarios[params["tables"]], params["name"]
            )
            for params in selected_params
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["ordinary", "awkward"])
@pytest.mark.parametrize("name", UNTIMED_STATEMENTS)
def test_query_matches_reference_sql(checks, name, tables):
    checks[name, tables].result()
