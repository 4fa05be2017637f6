"""Quality rules whose thresholds adapt to each language and source. Only native expressions are used.

Each document is measured once. Its signals are counted into quantile sketches with logarithmic bins (DDSketch, by
Masson, Rim and Lee). Such sketches merge by adding counts, so they shrink before every shuffle, can be stored and
combined across crawls, and give the same thresholds under any partitioning. A threshold is a fence some multiple of the
interquartile range beyond a quartile: unlike a fixed percentile, it rejects nothing from a group without outliers.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    create_map,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    log,
    map_from_entries,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from lanewise.llm.rows import WORD, let, row_key, text_or_empty, exclude_by_key
from lanewise.operators.frames import broadcast_or_salted_join, with_expensive_column
from lanewise.sources.workspace import materialize

MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
MIN_GROUP_SIZE = 200
RELATIVE_ERROR = 0.01

_BIN_GROWTH = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Signals below this share the lowest bin.
_MIN_SIGNAL = 1e-9
_INPUT_COLUMNS = ("text", "lang", "source")


@dataclass(frozen=True)
class Rule:
    """Rejects a document whose ``count`` per ``total`` lies ``reach`` interquartile ranges beyond its group's quartile.

    The range counts as ``least_spread`` at least, since in most groups a signal such as symbols per word hardly varies.
    """

    name: str
    count: str
    total: str
    least_spread: float
    reach: float = 3.0
    two_sided: bool = False

    @property
    def signal(self) -> Column:
        return try_divide(self.count, self.total)


RULES = (
    Rule("word_length", "word_chars", "n_words", least_spread=0.75, two_sided=True),
    Rule("symbols", "n_symbols", "n_words", least_spread=0.04),
    Rule("capitals", "n_capitals", "word_chars", least_spread=0.08),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", least_spread=0.2),
    Rule("repeated_words", "n_repeat_words", "n_words", least_spread=0.15),
)


def evaluate_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, min_group: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Per row: the columns of :func:`measure`, the names of its ``broken_rules``, and whether it is ``kept``.

    A document is kept if it passes the base test and lies within all fences of its language and source. A value on a
    fence is within it. A null text has no words and so fails. A null language or source is a group like any other.
    Every row is judged and counted, whether its id is null or repeated. Long texts are read whole, other columns are
    ignored, and an empty table gives an empty one.
    """
    return _evaluate_rules(documents, rules, min_group).drop("key")


def drop_low_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, min_group: int = MIN_GROUP_SIZE
) -> DataFrame:
    """The rows that :func:`judge_documents` keeps, with all their columns."""
    rejected = _evaluate_rules(documents, rules, min_group).filter(~col("kept"))
    return exclude_by_key(documents, row_key(*_INPUT_COLUMNS), rejected.select("key"))


def compute_quality_metrics(documents: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, the counts that the rules read, ``base_failed``, ``lang``, ``source`` and a row ``key``.

    ``n_dup_lines`` counts the lines with a word that equal an earlier one. ``n_repeat_words`` counts the words inside
    any three-word window that occurs twice or more. The base test fails under 50 words or over half of them repeated.
    """
    texts = documents.select(
        "doc_id",
        "lang",
        "source",
        row_key(*_INPUT_COLUMNS).alias("key"),
        text_or_empty().alias("text"),
    )
    split = with_expensive_column(
        texts, "words", regexp_extract_all("text", lit(WORD), 0)
    )
    split = split.withColumn(
        "lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": _count_characters("[#*$%&|<>]"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_capitals": _count_characters(r"\p{Lu}"),
    }
    longs = [count.cast("long").alias(name) for name, count in counts.items()]
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    measured = split.select("doc_id", *longs, "lang", "source", "key")
    return measured.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
    )


def build_signal_sketches(
    measured: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """``lang, source, rule, bin, count``: one sketch per group and rule, over the documents that pass the base test."""
    bins = [
        struct(
            lit(rule.name).alias("rule"),
            _bin_index(coalesce(rule.signal, lit(0.0))).alias("bin"),
        )
        for rule in rules
    ]
    binned = measured.filter(~col("base_failed")).select(
        "lang", "source", inline(array(*bins))
    )
    return binned.groupBy("lang", "source", "rule", "bin").count()


def merge_sketches(
    sketches: DataFrame, by: Sequence[str] = ("lang", "source")
) -> DataFrame:
    """One sketch per rule and value of ``by``, from any union of sketches."""
    return sketches.groupBy(*by, "rule", "bin").agg(F.sum("count").alias("count"))


def compute_thresholds(
    sketches: DataFrame, rules: Sequence[Rule] = RULES, min_group: int = MIN_GROUP_SIZE
) -> DataFrame:
    """``lang, source, rule, low, high``. One-sided rules have no ``low``.

    A source with fewer than ``min_group`` documents takes the quartiles of its whole language, and a language that
    small takes those of the corpus.
    """
    by_source = _compute_quartiles(
        sketches, ["lang", "source"], "of_source"
    ).withColumn("language", struct("lang"))
    by_language = (
        _compute_quartiles(sketches, ["lang"], "of_language")
        .withColumn("language", struct("lang"))
        .drop("lang")
    )
    levels = by_source.join(by_language, ["language", "rule"]).join(
        _compute_quartiles(sketches, [], "of_corpus"), "rule"
    )
    trusted = [
        when(col(level)["size"] >= min_group, col(level))
        for level in ("of_source", "of_language")
    ]
    chosen = levels.withColumn("quartiles", coalesce(*trusted, "of_corpus"))

    def setting(name: str) -> Column:
        return create_map(
            *(lit(part) for rule in rules for part in (rule.name, getattr(rule, name)))
        )[col("rule")]

    lower = col("quartiles.lower")
    upper = col("quartiles.upper")
    margin = setting("reach") * greatest(upper - lower, setting("least_spread"))
    fences = [
        when(setting("two_sided"), lower - margin).alias("low"),
        (upper + margin).alias("high"),
    ]
    return chosen.select("lang", "source", "rule", *fences)


def apply_thresholds(
    measured: DataFrame, fences: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """``measured`` with ``broken_rules`` and ``kept``. A group that has no ``fences`` has only the base test."""
    group = struct("lang", "source").alias("group")
    by_rule = map_from_entries(collect_list(struct("rule", struct("low", "high"))))
    lookup = fences.groupBy(group).agg(by_rule.alias("fences"))
    row_bytes = octet_length(concat_ws("", "group.lang", "group.source")) + 64 * (
        len(rules) + 1
    )
    joined = broadcast_or_salted_join(
        measured.select("*", group), lookup, row_bytes, ["group"], ["key"], "left"
    )

    def broken(rule: Rule) -> Column:
        fence = col("fences")[rule.name]
        return when(
            (rule.signal < fence["low"]) | (rule.signal > fence["high"]), rule.name
        )

    judged = joined.select(
        *measured.columns,
        array_compact(array(*map(broken, rules))).alias("broken_rules")
    )
    return judged.withColumn("kept", ~col("base_failed") & (size("broken_rules") == 0))


def _evaluate_rules(
    documents: DataFrame, rules: Sequence[Rule], min_group: int
) -> DataFrame:
    measured = materialize(compute_quality_metrics(documents), "measures")
    sketches = materialize(build_signal_sketches(measured, rules), "sketches")
    return apply_thresholds(
        measured, compute_thresholds(sketches, rules, min_group), rules
    )


def _count_characters(character_class: str) -> Column:
    return length("text") - length(regexp_replace("text", character_class, ""))


def _count_repeated_words(words: Column) -> Column:
    """Sorting brings equal windows together: first all of them by a hash, then the few suspects by their words."""
    position_bits = 2**32 - 1

    def window(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(3)]

    def with_a_twin(items: Column, same) -> Column:
        def has_twin(item: Column, index: Column) -> Column:
            return same(item, get(items, index - 1)) | same(item, get(items, index + 1))

        return F.filter(items, has_twin)

    def same_hash(one: Column, other: Column) -> Column:
        return shiftrightunsigned(one.bitwiseXOR(other), 32) == 0

    def spelled_out(key: Column) -> Column:
        start = key.bitwiseAND(position_bits).cast("int")
        return struct(
            concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - 3)
    keys = transform(
        starts,
        lambda start: xxhash64(*window(start))
        .bitwiseAND(~position_bits)
        .bitwiseOR(start),
    )
    suspects = transform(
        let(sort_array(keys), lambda in_order: with_a_twin(in_order, same_hash)),
        spelled_out,
    )
    repeated = let(
        sort_array(suspects),
        lambda in_order: with_a_twin(
            in_order, lambda one, other: one["words"] == other["words"]
        ),
    )
    covered = flatten(
        transform(repeated["start"], lambda start: array(start, start + 1, start + 2))
    )
    return when(size(words) > 3, size(array_distinct(covered))).otherwise(0)


def _bin_index(signal: Column) -> Column:
    return ceil(log(greatest(signal, lit(_MIN_SIGNAL))) / math.log(_BIN_GROWTH))


def _compute_quartiles(sketches: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    """Per rule and value of ``by``, its ``size`` and quartiles. A sketch has a few thousand bins at most."""
    sketch = Window.partitionBy(*by, "rule")
    share = F.sum("count").over(sketch.orderBy("bin")) / F.sum("count").over(sketch)
    ranked = merge_sketches(sketches, by).withColumn("share", share)

    def quantile(rank: float) -> Column:
        return F.pow(
            lit(_BIN_GROWTH), F.min(when(col("share") >= rank, col("bin")))
        ) * (1 - RELATIVE_ERROR)

    summary = struct(
        F.sum("count").alias("size"),
        quantile(0.25).alias("lower"),
        quantile(0.75).alias("upper"),
    )
    return ranked.groupBy(*by, "rule").agg(summary.alias(name))
