"""Filter URLs against allowlists and blocklists, using a broadcast trie of reversed host labels and path segments."""

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count_if,
    greatest,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    struct,
    translate,
)

from lanewise.llm.rows import hash_bucket, share, sanitize_text
from lanewise.sources.workspace import intermediates, materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"
MAX_TRIE_BYTES = 2**27

# Conservative estimate of the memory used per trie node.
_NODE_BYTES = 500
_MATCH_TYPE = "struct<length: int, verdict: string, rule: string>"


class RuleMatch(NamedTuple):
    """A rule that matches a URL. Tuple ordering defines precedence: the longest rule wins, and block wins ties."""

    length: int
    verdict: str
    rule: str


@dataclass
class RuleTrie:
    """``example.org/en/1`` lies along ``org``, ``example``, ``/``, ``en/``, and ends there in the open segment ``1``.

    A label never holds a slash and a whole segment always does, so both kinds of edge can leave one node.
    """

    edges: dict[str, "RuleTrie"] = field(default_factory=dict)
    endings_by_length: dict[int, dict[str, RuleMatch]] = field(default_factory=dict)

    @classmethod
    def of(cls, rules: Iterable[tuple[str, str, str]]) -> "RuleTrie":
        root = cls()
        for host, path, verdict in rules:
            node, (*segments, segment_prefix) = root, path.split("/")
            for edge in [
                *_reversed_labels(host),
                *(f"{segment}/" for segment in segments),
            ]:
                node = node.edges.setdefault(edge, cls())
            match = RuleMatch(len(host + path), verdict, host + path)
            matches_by_prefix = node.endings_by_length.setdefault(
                len(segment_prefix), {}
            )
            matches_by_prefix[segment_prefix] = max(
                match, matches_by_prefix.get(segment_prefix, match)
            )
        return root

    def best_match(self, host: str, path: str) -> RuleMatch | None:
        segments = path.split("/")
        complete_segments = [f"{segment}/" for segment in segments[:-1]]
        matches = (
            matches_by_prefix.get(segment[:length])
            for host_node in self._walk(_reversed_labels(host))
            for path_node, segment in zip(host_node._walk(complete_segments), segments)
            for length, matches_by_prefix in path_node.endings_by_length.items()
        )
        return max(filter(None, matches), default=None)

    def _walk(self, edges: Iterable[str]) -> Iterator["RuleTrie"]:
        """Yield this node and each node along ``edges``, stopping at the first missing edge."""
        node = self
        yield node
        for edge in edges:
            if (node := node.edges.get(edge)) is None:
                return
            yield node


def evaluate_urls(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default: str = ALLOW,
    trie_bytes: int = MAX_TRIE_BYTES,
) -> DataFrame:
    """Add the ``host`` and ``path`` parsed from ``url``, the best matching ``rule`` (if any) and the ``verdict``.

    ``rules_df`` must follow :data:`RULE_SCHEMA`. A rule matches its host and all subdomains when its path is a prefix
    of the URL's path; a null or empty host or path is a wildcard. The longest rule wins, and block wins ties. A verdict
    other than allow or block raises an error. Rule sets larger than ``trie_bytes`` are hash-partitioned into multiple
    tries, which are applied sequentially.

    The host is everything between ``://`` and the path, with A-Z lowercased. A URL that is null or lacks ``://`` has
    an empty host and path. URLs are never truncated. Rows are evaluated independently, the four output columns
    overwrite existing columns of the same name, and empty input produces empty output.
    """
    url = sanitize_text("url")
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    parsed_df = pages_df.withColumns({"host": _lower_ascii(host), "path": path}).drop(
        "rule"
    )
    n_tries, tries = _build_tries(rules_df, trie_bytes)
    if n_tries == 1:
        evaluated_df = parsed_df.withColumn(
            "rule", _best_match(share(pages_df.sparkSession, next(tries)))
        )
    else:
        evaluated_df = parsed_df.join(
            _match_tries_sequentially(
                parsed_df.select("host", "path").distinct(), tries
            ),
            ["host", "path"],
        )
    return evaluated_df.withColumns(
        {"rule": col("rule.rule"), "verdict": coalesce("rule.verdict", lit(default))}
    )


def drop_blocked(
    pages_df: DataFrame, rules_df: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return the rows of ``pages_df`` that :func:`evaluate_urls` allows, preserving the input schema."""
    evaluated_df = evaluate_urls(
        pages_df.select("url", struct("*").alias("row")), rules_df, default
    )
    return evaluated_df.filter(col("verdict") == ALLOW).select("row.*")


def _reversed_labels(host: str) -> list[str]:
    return host.split(".")[::-1] if host else []


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _build_tries(
    rules_df: DataFrame, trie_bytes: int
) -> tuple[int, Iterator[RuleTrie]]:
    """Return the number of tries needed for the rules and an iterator that builds them lazily."""
    rules_df = rules_df.select(
        _lower_ascii(sanitize_text("host")).alias("host"),
        sanitize_text("path").alias("path"),
        "verdict",
    )
    rule_text = concat("host", "path")
    rule_bytes = (
        regexp_count(rule_text, lit("[./]")) + 2
    ) * _NODE_BYTES + 2 * octet_length(rule_text)
    is_invalid_verdict = ~col("verdict").isin(ALLOW, BLOCK).eqNullSafe(True)
    n_bytes, n_invalid = rules_df.agg(
        F.sum(rule_bytes), count_if(is_invalid_verdict)
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} rules have a verdict other than {ALLOW} or {BLOCK}"
        )
    n_tries = math.ceil((n_bytes or 1) / trie_bytes)
    bucket_dfs = (
        rules_df.filter(hash_bucket(n_tries, "host", "path") == bucket)
        for bucket in range(n_tries)
    )
    return n_tries, (
        RuleTrie.of(bucket_df.distinct().collect()) for bucket_df in bucket_dfs
    )


def _match_tries_sequentially(
    urls_df: DataFrame, tries: Iterator[RuleTrie]
) -> DataFrame:
    """Find the best ``rule`` for each ``host, path``, with one pass per trie so that no task holds more than one."""
    matches_df = urls_df.withColumn("rule", lit(None).cast(_MATCH_TYPE))
    with intermediates(urls_df.sparkSession, "url-matches") as checkpoint:
        for trie in tries:
            broadcast_trie = share(urls_df.sparkSession, trie)
            matches_df = checkpoint(
                matches_df.withColumn(
                    "rule", greatest("rule", _best_match(broadcast_trie))
                )
            )
            broadcast_trie.destroy()
        return materialize(matches_df, "url-matches")


def _best_match(broadcast_trie: Broadcast) -> Column:
    """Return a column with the broadcast trie's best match for the ``host`` and ``path`` columns."""
    match_type = pa.struct(
        {"length": pa.int32(), "verdict": pa.string(), "rule": pa.string()}
    )

    @arrow_udf(_MATCH_TYPE)
    def best_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(
            map(broadcast_trie.value.best_match, hosts.to_pylist(), paths.to_pylist()),
            match_type,
        )

    return best_match("host", "path")
