"""All addresses, numbers and keys in this module are synthetic test data."""

import hashlib
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lanewise.llm.pii.detection import (
    bootstrap_tagger,
    detect_pii,
    fit_tagger,
    redact_pii,
)
from lanewise.llm.pii.examples import generate_synthetic_examples
from lanewise.llm.pii.network import Network
from lanewise.llm.pii.patterns import Span, find_pattern_spans
from lanewise.llm.pii.tagging import _CandidateSpan, _merge_candidate_spans, tag_texts
from lanewise.llm.pii.training import TrainingConfig, compute_loss_and_gradients
from lanewise.llm.queries import personal_data
from tests.comparing import assert_same_rows, data_folder
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_table,
    with_clashing_columns,
)

N_TAGS = 6
LABELLED_TEXT_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, end: int>>"
)
SECRET_KEY = "9f2c41d07ab35e68c1d2e3f4a5b60718293a4b5c"
FRAGMENTS = [
    *"a@._+- (é",
    "a@b.c",
    "1.",
    "0255.",
    "256",
    "1.2.3",
    "4111 1111",
    "11111111",
    "+1",
    "555",
]


def reference_pii_spans(text: str) -> list[tuple]:
    def extract_digits(candidate: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def is_card_number(candidate: str) -> bool:
        luhn_digits = "".join(
            str(digit * (1 + i % 2))
            for i, digit in enumerate(extract_digits(candidate)[::-1])
        )
        return (
            13 <= len(extract_digits(candidate)) <= 19
            and sum(extract_digits(luhn_digits)) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in detectors.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return bootstrap_tagger(
        spark.read.parquet(f"{data_folder('sf0.001')}/documents.parquet")
    )


@settings(max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_pattern_spans_match_regex_reference(fragments):
    assert find_pattern_spans("".join(fragments)) == reference_pii_spans(
        "".join(fragments)
    )


def test_pattern_matching_scales_to_very_long_words_and_numbers():
    text = "a" * 500_000 + "@ " + "7" * 500_000 + " x " + "0" * 9000 + "1.2.3.4"
    assert find_pattern_spans(text) == [Span("ip", len(text) - 9007, len(text))]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(
            weights.astype(np.float64)
            for weights in Network.untrained(3, 2, N_TAGS, rng)
        )
    )
    symbols = rng.integers(0, 3, (7, 2))
    tags = rng.integers(0, N_TAGS, (7, 2))
    loss, gradients = compute_loss_and_gradients(network, symbols, tags, leak=0)
    for weights, gradient in zip(network, gradients):
        perturbation = 1e-7 * rng.normal(size=weights.shape)
        weights += perturbation
        assert compute_loss_and_gradients(network, symbols, tags, leak=0)[
            0
        ] - loss == pytest.approx((gradient * perturbation).sum(), 1e-3)
        weights -= perturbation


def test_decoding_matches_exhaustive_path_search():
    rng = np.random.default_rng(1)
    network = Network.untrained(3, 2, N_TAGS, rng)
    network = network._replace(
        readout=100 * network.readout,
        transitions=rng.normal(size=(N_TAGS, N_TAGS)).astype(np.float32),
    )
    symbols = rng.integers(0, 128, (4, 60))
    paths = np.array(list(product(range(N_TAGS), repeat=4)))
    transition_scores = network.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    scores = (
        network.emissions(symbols)[np.arange(4), paths].sum(axis=1)
        + transition_scores[:, None]
    )
    assert (network.decode(symbols).T == paths[scores.argmax(axis=0)]).all()
    weights = np.exp(scores - scores.max(axis=0))
    outside_tag_probs = (paths == 0).T @ weights / weights.sum(axis=0)
    assert network.chances(symbols)[:, 0] == pytest.approx(outside_tag_probs, abs=1e-4)


def test_tagger_generalizes_to_held_out_values_and_texts(tagger):
    examples = generate_synthetic_examples(
        [row["text"] for row in load_sample_table("documents", "sf0.1")[-200:]],
        500,
        seed=77,
    )
    spans_by_row = tag_texts(tagger, pa.array([text for text, _ in examples]))
    predicted = {(row, span) for row, spans in spans_by_row.items() for span in spans}
    expected = {
        (row, span) for row, (_, spans) in enumerate(examples) for span in spans
    }
    assert len(predicted & expected) > 0.96 * max(len(predicted), len(expected))


def test_spans_are_not_split_at_window_boundaries(tagger):
    texts = [
        f"{'and the ' * 80:.{length}} {SECRET_KEY} of the" for length in range(200, 600)
    ]
    assert tag_texts(tagger, pa.array(texts)) == {
        row: [Span("secret", 201 + row, 241 + row)] for row in range(400)
    }


def test_tagger_learns_from_a_table_of_labelled_spans(spark):
    examples = [(f"{generate_text(seed, 3)} ID-{seed:04}", seed) for seed in range(200)]
    rows = [(text, [("secret", len(text) - 7, len(text))]) for text, _ in examples] + [
        (None, None)
    ]
    labelled_df = spark.createDataFrame(rows, LABELLED_TEXT_SCHEMA)
    fitted_tagger = fit_tagger(labelled_df, TrainingConfig(steps=80, width=40))
    assert tag_texts(fitted_tagger, pa.array(["bade ID-0917"])) == {
        0: [Span("secret", 5, 12)]
    }
    detected_df = detect_pii(documents(spark, [(1, "bade ID-0917")]), fitted_tagger)
    assert_same_rows(detected_df.select("spans"), [([("secret", 5, 12, False)],)])


def test_tagger_learns_new_entity_type_from_spans_at_large_offsets(spark):
    def make_example(seed: int) -> tuple[str, list[tuple]]:
        prefix = generate_text(seed, 250)
        name = generate_text(-seed, 2).title()
        return f"{prefix} {name} {generate_text(seed, 9)}", [
            ("name", len(prefix) + 1, len(prefix) + 1 + len(name))
        ]

    edge_case_rows = [
        ("short", [("name", 9, 12), (None, 0, 1), ("name", None, 2), None]),
        ("", []),
    ]
    fitted_tagger = fit_tagger(
        spark.createDataFrame(
            [*map(make_example, range(200)), *edge_case_rows], LABELLED_TEXT_SCHEMA
        )
    )
    held_out = [make_example(seed) for seed in range(200, 250)]
    predictions = detect_pii(
        documents(spark, enumerate(text for text, _ in held_out)), fitted_tagger
    ).collect()
    assert fitted_tagger.kinds == ("name",)
    assert (
        sum(
            [span[:3] for span in row.spans] == held_out[row.doc_id][1]
            for row in predictions
        )
        >= 48
    )
    with pytest.raises(ValueError, match="no labelled span"):
        fit_tagger(spark.createDataFrame(edge_case_rows, LABELLED_TEXT_SCHEMA))


def test_merge_breaks_type_ties_by_earliest_span_and_drops_low_confidence_spans():
    candidates = [
        _CandidateSpan(4, 9, 1, 3, 3.0),
        _CandidateSpan(0, 5, 2, 3, 2.6),
        _CandidateSpan(20, 24, 1, 4, 3.5),
    ]
    assert _merge_candidate_spans(candidates, ("card", "phone"), 0.9) == [
        Span("phone", 0, 9)
    ]


def test_query_detects_pattern_spans_and_secrets_without_flagging_prose(spark):
    results = {
        row.doc_id: row for row in personal_data(spark, data_folder("sf0.01")).collect()
    }
    for document in load_sample_table("documents"):
        text, row = document["text"], results.pop(document["doc_id"])
        pattern_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in reference_pii_spans(text)
        ]
        secret_spans = [
            f"secret:{m.start()}:{m.end()}" for m in re.finditer("[0-9a-f]{40}", text)
        ]
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in pattern_spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        )
        assert {*pattern_spans, *secret_spans} <= {*row.spans.split(",")} and (
            not row.spans or re.search("[0-9]{2}|@", text)
        )
    assert not results


def test_redaction_changes_only_pii_in_edge_case_rows(spark, tagger):
    long_text = generate_text(1, 100_000)
    cases = [
        (f'😀 token = "{SECRET_KEY}" and the', '😀 token = "[SECRET]" and the'),
        (
            f"{long_text} to ann@example.org or (415) 555-0132.",
            f"{long_text} to [EMAIL] or [PHONE].",
        ),
        ("to the +1 10.20.30.40 555 and", "to the [PHONE] and"),
    ]
    input_df, expected_df = (
        documents(spark, make_edge_case_rows() + [(5, pair[i]) for pair in cases])
        for i in (0, 1)
    )
    assert_same_rows(
        redact_pii(with_clashing_columns(input_df), tagger),
        with_clashing_columns(expected_df),
    )
    detected_df = detect_pii(with_clashing_columns(input_df), tagger).filter(
        "startswith(text, '😀') OR text IS NULL"
    )
    assert_same_rows(
        detected_df.select("spans"), [([("secret", 11, 51, False)],), ([],), ([],)]
    )


def test_empty_table(spark):
    empty_df = documents(spark, [])
    assert detect_pii(
        empty_df, bootstrap_tagger(empty_df, TrainingConfig(steps=2))
    ).isEmpty()
