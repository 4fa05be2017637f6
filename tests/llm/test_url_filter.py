from urllib.parse import urlsplit

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lanewise.llm.queries import URL_RULES, url_verdicts
from lanewise.llm.url_filter import RULE_SCHEMA, RuleTrie, drop_blocked, evaluate_urls
from tests.comparing import assert_same_rows, data_folder
from tests.llm.corpus import (
    assert_query_matches_sql,
    load_sample_table,
    table,
    with_clashing_columns,
)

URL_CASES = [
    (
        "https://WWW.Example.ORG/en/123?x=/es/",
        "www.example.org",
        "/en/123",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
    ("http://example.org/es", "example.org", "/es", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://counterexample.org/es/", "counterexample.org", "/es/", "org/", "allow"),
    ("http://example.org#/es/", "example.org", "", None, "allow"),
    ("x://com/de/\na://b", "com", "/de/\na://b", "com/de/", "block"),
    ("x://com/de/\na://b", "com", "/de/\na://b", "com/de/", "block"),
    ("http://É.telecom/de/", "É.telecom", "/de/", None, "allow"),
    (
        "://" + "a." * 50_000 + "com/de" + "/" * 50_000,
        "a." * 50_000 + "com",
        "/de" + "/" * 50_000,
        "com/de/",
        "block",
    ),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]
HOSTS = st.text("ab.", max_size=4)
PATHS = st.text("ab/", max_size=5)


def pages(spark, urls):
    return with_clashing_columns(
        table(spark, {"url": pa.string()}, [(url,) for url in urls])
    )


@given(
    st.lists(st.tuples(HOSTS, PATHS, st.sampled_from(["allow", "block"])), min_size=10),
    st.lists(st.tuples(HOSTS, PATHS)),
)
def test_trie_matches_linear_scan_of_rules(rules, urls):
    trie = RuleTrie.of(rules)
    for host, path in urls:
        matching_rules = [
            (len(domain + prefix), verdict, domain + prefix)
            for domain, prefix, verdict in rules
            if (not domain or f".{host}".endswith(f".{domain}"))
            and path.startswith(prefix)
        ]
        assert trie.best_match(host, path) == max(matching_rules, default=None)


def test_query_matches_sql(spark):
    assert_query_matches_sql(spark, url_verdicts, data_folder("sf0.01"), "pages")


def test_query_matches_linear_scan_of_rules(spark):
    expected = []
    for page in load_sample_table("pages"):
        host, path = urlsplit(page["url"]).netloc.lower(), urlsplit(page["url"]).path
        matching_rules = [
            (domain + prefix, verdict)
            for domain, prefix, verdict in URL_RULES
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        longest_match = max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
        )
        expected.append((page["page_id"], host, path, *longest_match))
    assert_same_rows(url_verdicts(spark, data_folder("sf0.01")), expected)


@pytest.mark.parametrize("trie_bytes", [2**20, 4000])
def test_edge_case_urls_get_same_verdicts_with_single_or_multiple_tries(
    spark, trie_bytes
):
    rules_df = spark.createDataFrame(URL_RULES * 2, RULE_SCHEMA)
    evaluated_df = evaluate_urls(
        pages(spark, [case[0] for case in URL_CASES]), rules_df, trie_bytes=trie_bytes
    )
    assert_same_rows(
        evaluated_df.select("url", "host", "path", "rule", "verdict"), URL_CASES
    )


def test_block_takes_precedence_on_tie_and_null_rule_matches_all_urls(spark):
    rules = [
        ("A.b", "/", "allow"),
        ("a.b", "/", "block"),
        (None, None, "block"),
        ("b", None, "allow"),
    ]
    allowed_df = drop_blocked(
        pages(spark, ["x://a.b/", "x://c.b", "x://c/", None]),
        spark.createDataFrame(rules, RULE_SCHEMA),
    )
    assert_same_rows(allowed_df.select("url", "verdict"), [("x://c.b", "own verdict")])


def test_empty_tables_and_unknown_verdicts(spark):
    assert evaluate_urls(
        pages(spark, []), spark.createDataFrame(URL_RULES, RULE_SCHEMA)
    ).isEmpty()
    empty_rules_df = spark.createDataFrame([], RULE_SCHEMA)
    assert (
        evaluate_urls(pages(spark, ["x://a/"]), empty_rules_df, default="block")
        .first()
        .verdict
        == "block"
    )
    with pytest.raises(ValueError, match="verdict"):
        evaluate_urls(
            pages(spark, []), spark.createDataFrame([("a", "/", None)], RULE_SCHEMA)
        )
