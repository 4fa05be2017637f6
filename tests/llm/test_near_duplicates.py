import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lanewise.llm.hyperminhash import (
    ShingleSets,
    band_keys,
    estimate_jaccard,
    expected_collisions,
)
from lanewise.llm.near_duplicates import (
    SimilarityConfig,
    _DuplicateSearch,
    drop_near_duplicates,
    near_duplicate_groups,
)
from lanewise.llm.queries import near_duplicate_groups as query
from tests.comparing import assert_same_rows, data_folder
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_table,
    with_clashing_columns,
)


def reference_near_duplicates(texts: dict[int, str | None]) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    components = {doc_id: {doc_id} for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        n_shared = len(shingles[left_id] & shingles[right_id])
        if n_shared and 100 * n_shared >= 75 * (
            len(shingles[left_id]) + len(shingles[right_id]) - n_shared
        ):
            merged = components[left_id] | components[right_id]
            components |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in components.items()
    ]


def generate_sketches(seed: int, n_sets: int, set_size: int) -> np.ndarray:
    hashes = np.sort(
        np.random.default_rng(seed).integers(0, 2**64, (n_sets, set_size), np.uint64)
    )
    return ShingleSets(hashes.ravel(), np.arange(n_sets + 1) * set_size).registers()


@pytest.mark.parametrize(
    ("one_size", "other_size"), [(60, 90), (3000, 3000), (300, 5000)]
)
def test_jaccard_estimate_corrects_for_random_collisions_in_disjoint_sets(
    one_size, other_size
):
    left = np.repeat(generate_sketches(0, 300, one_size), 300, axis=0)
    right = np.tile(generate_sketches(1, 300, other_size), (300, 1))
    sizes = np.full(len(left), one_size), np.full(len(left), other_size)
    estimate, n_used_registers = estimate_jaccard(left, right, *sizes)
    assert (
        abs((estimate * n_used_registers).mean())
        < 0.15 * expected_collisions(*sizes)[0]
    )


@pytest.mark.parametrize("n_shingles", [4, 40, 2000])
def test_pairs_at_threshold_have_unbiased_estimates_and_share_an_lsh_band(n_shingles):
    full_texts = [generate_text(seed, n_shingles + 4) for seed in range(300)]
    truncated_texts = [
        " ".join(text.split()[: 3 * n_shingles // 4 + 4]) for text in full_texts
    ]
    left, right = (
        ShingleSets.of(pa.array(texts), 5) for texts in (full_texts, truncated_texts)
    )
    estimate, _ = estimate_jaccard(
        left.registers(), right.registers(), left.sizes, right.sizes
    )
    assert estimate.mean() == pytest.approx(0.75, abs=0.01)
    per_band = SimilarityConfig().per_band
    assert (
        (
            band_keys(left.registers(), per_band)
            == band_keys(right.registers(), per_band)
        )
        .any(axis=1)
        .all()
    )


def test_query_matches_reference(spark):
    expected = reference_near_duplicates(
        {row["doc_id"]: row["text"] for row in load_sample_table("documents")}
    )
    assert_same_rows(query(spark, data_folder("sf0.01")), expected)


@pytest.mark.parametrize("tile_documents", [500, 16])
def test_transitive_chains_large_buckets_and_borderline_pairs_match_reference(
    large_network_spark, tile_documents
):
    rng = random.Random(0)
    words = generate_text(0, 700).split()
    chain = [" ".join(words[start : start + 74]) for start in range(0, 600, 10)]
    # These share buckets through a long common prefix, but a bucket's representative rarely matches its other members.
    templated = [
        f"{generate_text(1, 100)} {generate_text(100 + i // 2, rng.randint(17, 30))} {i}"
        for i in range(160)
    ]
    duplicates = [
        generate_text(2, 60).upper(),
        generate_text(2, 60).upper().replace(" ", "\n "),
    ] * 20
    borderline = [
        generate_text(3, 104),
        generate_text(3, 79),
        generate_text(4, 104),
        generate_text(4, 78),
        "one two",
        "ONE  two",
        "one two three",
        "é",
        "É",
    ]
    non_duplicates = [
        f"{generate_text(5, 100)} {generate_text(500 + i, 45)}" for i in range(150)
    ]
    texts = [*chain, *templated, *duplicates, *borderline, *non_duplicates]
    texts_by_id = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    groups_df = near_duplicate_groups(
        documents(large_network_spark, texts_by_id.items()),
        SimilarityConfig(tile_documents=tile_documents),
    )
    assert_same_rows(groups_df, reference_near_duplicates(texts_by_id))


@pytest.mark.parametrize(
    ("own_words", "share_in_doubt"), [((25, 25), 0), ((8, 40), 0.05)]
)
def test_templated_documents_are_compared_exhaustively_only_near_threshold(
    spark, monkeypatch, own_words, share_in_doubt
):
    rng = random.Random(0)
    original_tiles = _DuplicateSearch._tiles
    probe_ids = []

    def spy_on_tiles(search, members):
        large_groups_df = members.groupBy("group").count().filter("count > 20")
        probe_ids.append(
            {
                row.doc_id
                for row in members.filter("probes")
                .join(large_groups_df, "group")
                .collect()
            }
        )
        return original_tiles(search, members)

    monkeypatch.setattr(_DuplicateSearch, "_tiles", spy_on_tiles)
    texts = {
        doc_id: f"{generate_text(0, 104)} {generate_text(doc_id, rng.randint(*own_words))}"
        for doc_id in range(1, 601)
    }
    groups_df = near_duplicate_groups(
        documents(spark, texts.items()), SimilarityConfig(tile_documents=16)
    )
    assert_same_rows(groups_df, reference_near_duplicates(texts))
    assert len(probe_ids[-1]) <= share_in_doubt * len(texts)


def test_deduplicates_edge_case_rows_to_one_row_per_group(spark):
    rows = [
        *make_edge_case_rows(),
        (7, generate_text(4, 190_000)),
        (8, ""),
        (9, generate_text(7, 80)),
        (10, generate_text(6, 80)),
        (None, generate_text(5, 80)),
    ]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(documents(spark, rows))
    )
    expected_ids = [1, 2, 3, 4, 5, 6, 8, 10, None, None, None, -(2**63)]
    assert_same_rows(
        deduplicated_df.select("doc_id", "kept"),
        [(doc_id, "own kept") for doc_id in expected_ids],
    )


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
