"""Tests for benchmark decontamination. The benchmark items defined here are synthetic."""

import math
import random
import re

import pyarrow as pa
import pytest

from lanewise.llm.decontamination import (
    ContaminationCriteria,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from lanewise.llm.queries import benchmark_leaks
from lanewise.llm.templates import TokenKind, readings
from tests.comparing import assert_same_rows, data_folder
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_table,
    table,
    with_clashing_columns,
)

BENCHMARK_SCHEMA = {"item_id": pa.int64(), "text": pa.string()}
QUESTION_TEMPLATE = "{} walks {} {} to meet {} at the old mill, and then {} rides {} {} back with {}. How many {} did they cover?"
QUESTION = QUESTION_TEMPLATE.format(
    "Alice", 3, "miles", "Bob", "Alice", 12, "miles", "Bob", "miles"
)
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (2, QUESTION),
    (3, "name the longest river of the driest land"),
    (4, "two words"),
    (6, "0 " * 40),
    (5, None),
    (None, ""),
]


def test_tokens_get_typed_placeholders():
    _, template = readings(
        pa.array(
            [
                "The Mary Jane ran 1,200.5 km, twenty-five miles; m I USA 日本",
                "",
                "s Émile",
            ]
        )
    )
    expected_kinds = (
        "WORD NAME WORD NUMBER UNIT NUMBER UNIT WORD WORD WORD WORD WORD WORD NAME"
    )
    assert [TokenKind(kind).name for kind in template.kind] == expected_kinds.split()
    assert template.row.tolist() == [0] * 12 + [2, 2]


@pytest.mark.parametrize("filter_bytes", [2**20, 16])
def test_detects_question_variants_only_with_consistent_slots(
    large_network_spark, filter_bytes
):
    passages = [
        QUESTION,
        QUESTION.upper().replace(",", " -\n"),
        QUESTION_TEMPLATE.format(
            "Mary Jane",
            "4.5",
            "meters",
            "Émile",
            "Mary Jane",
            "twenty-one",
            "meters",
            "Émile",
            "meters",
        ),
        QUESTION_TEMPLATE.format(
            "Bob", 7, "miles", "Alice", "Bob", 7, "miles", "Alice", "miles"
        ).replace("and then", "and only then"),
        "Name the longest river of the driest land!",
        QUESTION_TEMPLATE.format(
            "Carol", 3, "hours", "Dan", "Erin", 12, "miles", "Frank", "grams"
        ),
        QUESTION_TEMPLATE.format(
            "Carol", 9, "miles", "Carol", "Carol", 8, "yards", "Carol", "miles"
        ),
        "Zoe walks 3 miles to meet Bob at the new bridge. two words",
        "0 " * 9,
    ]
    rows = [
        (doc_id, f"{generate_text(doc_id, 20)} {text} {generate_text(-doc_id, 20)}")
        for doc_id, text in enumerate(passages)
    ]
    spark = large_network_spark
    criteria = ContaminationCriteria(filter_bytes=filter_bytes)
    leaks_df = find_leaks(
        documents(spark, rows),
        table(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS),
        criteria,
    )
    expected = [
        (0, 1, 26, 1.0, 0),
        (1, 1, 26, 1.0, 0),
        (2, 1, 26, 1.0, 9),
        (3, 1, 26, 1.0, 6),
        (4, 3, 8, 1.0, 0),
    ]
    expected.append((7, 4, 2, 1.0, 0))
    assert_same_rows(
        leaks_df.select(
            "key.doc_id", "item_id", "matched_tokens", "coverage", "changed"
        ),
        expected,
    )


def collect_leaks(
    spark, items: list[str], passages: list[str]
) -> list[tuple[int, int]]:
    rows = [
        (doc_id, f"{generate_text(doc_id, 9)} {text} {generate_text(-doc_id, 9)}")
        for doc_id, text in enumerate(passages)
    ]
    leaks_df = find_leaks(
        documents(spark, rows), table(spark, BENCHMARK_SCHEMA, enumerate(items))
    )
    return sorted(map(tuple, leaks_df.select("key.doc_id", "item_id").collect()))


def test_detects_short_numeric_and_rare_script_items(spark):
    race_template = "{} ran {} km in {} minutes, {} ran {} km in {} minutes, {} ran {} km in {} minutes. Who won?"
    ideographs = "".join(map(chr, range(0x20000, 0x2001E)))
    items = [
        "What is the capital of Burkina Faso?",
        race_template.format("Tom", 5, 20, "Ann", 7, 30, "Joe", 9, 45),
        ideographs,
    ]
    items += ["Ouagadougou", "3, 1, 4, 1, 5, 9, 2, 6, 5", "\U00010400\U00010429 x"]
    contaminated = [
        items[0].lower(),
        race_template.format("Kim", 4, 18, "Lea", 8, 33, "Max", 6, 41),
        *items[2:5],
        items[5].upper(),
    ]
    clean = [
        "the capital of Burkina Faso",
        ideographs[::-1],
        "Bamako",
        "2, 7, 1, 7, 8, 0, 4, 3, 8",
    ]
    clean.append("\U00010429\U00010400 x")
    assert collect_leaks(spark, items, contaminated + clean) == [
        (i, i) for i in range(len(items))
    ]


def test_slot_consistency_is_enforced_across_inserted_words(spark):
    consistent = QUESTION_TEMPLATE.format(
        "Carol", 4, "yards", "Dan", "Carol", 9, "yards", "Dan", "yards"
    )
    inconsistent = QUESTION_TEMPLATE.format(
        "Carol", 4, "yards", "Dan", "Erin", 9, "yards", "Frank", "yards"
    )
    passages = [
        text.replace("and then", "and only then") for text in (consistent, inconsistent)
    ]
    assert collect_leaks(
        spark, [QUESTION], [*passages, f"{inconsistent} {consistent}"]
    ) == [(0, 0), (2, 0)]


def test_boilerplate_instruction_alone_is_not_flagged(spark):
    instruction = "read the question below with care and then give your answer in one short plain sentence"
    items = [f"{instruction} {generate_text(1000 + i, 10)}" for i in range(400)]
    items += [f"{instruction} what is {i} plus {i + 1}" for i in range(100)]
    passages = [
        items[7],
        items[8].removeprefix(instruction),
        f"{instruction} what is 500 plus 7",
    ]
    passages += [instruction, f"{instruction} what is"] * 150
    assert collect_leaks(spark, items, passages) == [(0, 7), (1, 8), (2, 400)]


def test_variant_detection_matches_reference_template_matcher(large_network_spark):
    rng, slot_values = random.Random(0), {
        "N": ["Ann", "Ben", "Cy"],
        "#": ["1", "22", "3.5"],
        "U": ["miles", "grams"],
    }
    kind_by_value = {
        value: kind for kind, values in slot_values.items() for value in values
    }
    templates = [
        [
            token
            for word in generate_text(seed, rng.randint(4, 6)).split()
            for token in (word, rng.choice("NN#U"))
        ]
        for seed in range(2000, 2030)
    ]
    items, passages = (
        [
            [rng.choice(slot_values.get(token, [token])) for token in template]
            for template in batch
        ]
        for batch in (templates, templates * 12)
    )

    def matches_item(passage: list[str], item: list[str]) -> bool:
        width = max(8, math.ceil(0.7 * len(item)))
        if any(
            passage[start : start + width] == item[start : start + width]
            for start in range(len(item) - width + 1)
        ):
            return True
        if [kind_by_value.get(token, token) for token in passage] != [
            kind_by_value.get(token, token) for token in item
        ]:
            return False
        slots = [(old, new) for old, new in zip(item, passage) if old in kind_by_value]
        n_splits = sum(
            len({new for old, new in slots if old == value}) - 1
            for value in dict(slots)
        )
        non_numeric = [(old, new) for old, new in slots if kind_by_value[old] != "#"]
        n_merges = sum(
            len({old for old, new in non_numeric if new == value}) - 1
            for value in {new for _, new in non_numeric}
        )
        return 5 * (n_splits + n_merges) <= len(slots)

    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(passages)
        for item_id, item in enumerate(items)
        if matches_item(text, item)
    ]
    assert 50 < len(expected) < len(passages) - 50
    assert (
        collect_leaks(
            large_network_spark,
            *([" ".join(text) for text in corpus] for corpus in (items, passages)),
        )
        == expected
    )


def test_query_flags_documents_iff_they_share_a_13_gram_with_benchmark(spark):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"\w+", text.casefold())
        return set(zip(*(words[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(
        *(extract_ngrams(item["text"]) for item in load_sample_table("benchmark"))
    )
    expected = [
        (row["doc_id"], bool(extract_ngrams(row["text"]) & benchmark_ngrams))
        for row in load_sample_table("documents")
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_same_rows(
        benchmark_leaks(spark, data_folder("sf0.01")).select("doc_id", "contaminated"),
        expected,
    )


def test_edge_case_rows_are_checked_independently(spark):
    fragment_length = len(QUESTION) // 3
    clean = [
        *make_edge_case_rows(),
        (20, QUESTION[:fragment_length]),
        (21, QUESTION[fragment_length : 2 * fragment_length]),
    ]
    contaminated = [
        (None, QUESTION),
        (5, QUESTION),
        (5, QUESTION),
        (30, f"{generate_text(0, 200_000)} {QUESTION}"),
    ]
    documents_df = with_clashing_columns(documents(spark, clean + contaminated))
    benchmark_df = table(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    assert_same_rows(
        drop_contaminated(documents_df, with_clashing_columns(benchmark_df)),
        with_clashing_columns(documents(spark, clean)),
    )
    flagged_df = (
        flag_contaminated(documents_df, benchmark_df)
        .filter("contaminated")
        .select("doc_id", "n_items", "key")
    )
    assert_same_rows(flagged_df, [(doc_id, 1, "own key") for doc_id, _ in contaminated])


def test_empty_tables(spark):
    assert flag_contaminated(
        documents(spark, []), table(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [(1, QUESTION)]), table(spark, BENCHMARK_SCHEMA, [])
        ).count()
        == 1
    )
