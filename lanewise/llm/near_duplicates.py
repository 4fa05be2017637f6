"""Near-duplicate detection using LSH on HyperMinHash sketches, with every edge verified on the full shingle sets.

Documents with identical shingle sets are deduplicated first. Those that then share an LSH band form a bucket, and
buckets are processed in two passes that never materialize all pairs in a bucket:

1. Compare each member only with its bucket's *hub*. This connects duplicate clusters of any size in linear time.
2. If a bucket still spans several components, compare the members outside the largest one with all other members. A
   pair that shares a band is therefore skipped only if it is already connected or provably below the threshold.

Pages generated from the same template produce a few skewed buckets. Before the second pass, an exact size bound prunes
those with too much unique text, and the rest are compared with the shortest one, to which they are most similar.

All passes run in tiles of bounded size. Each tile first estimates pairwise similarity from the sketches. Only documents
in a candidate pair are joined with their text, and the tile returns a spanning forest of the verified edges.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from lanewise.graph.components import with_connected_components
from lanewise.llm import arrays
from lanewise.llm.hyperminhash import (
    N_REGISTERS,
    ShingleSets,
    band_keys,
    estimate_jaccard,
    registers_per_band,
)
from lanewise.llm.rows import (
    hash_bucket,
    deduplicate_by_id,
    repartition_and_sort,
    text_or_empty,
    exclude_by_key,
)
from lanewise.operators.frames import prevent_broadcast
from lanewise.sources.workspace import Materializer, intermediates, materialize

_PAIRS_PER_BATCH = 2**14


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria and tiling limits for near-duplicate detection.

    Bands are sized so that a pair exactly at the threshold shares no band with probability ``miss_rate``. Pairs whose
    estimate is at most ``standard_errors`` below the threshold are still verified. Each side of a tile holds about
    ``tile_documents`` documents, or fewer if they would exceed ``tile_shingles``.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(3, 4)
    miss_rate: float = 1e-5
    standard_errors: float = 4.5
    tile_documents: int = 500
    tile_shingles: int = 1_000_000

    @property
    def per_band(self) -> int:
        return registers_per_band(float(self.threshold), self.miss_rate)


def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept`` for each document.

    Two documents share an edge if the Jaccard similarity of their shingle sets meets the threshold. Text that is null
    or has no words matches nothing. Rows are deduplicated by id, keeping the maximum text. A row with a null id cannot
    be part of an edge, so it is kept with a null component. Long texts are not truncated, other columns are ignored,
    and empty input produces empty output.
    """
    return _assign_groups(
        deduplicate_by_id(documents.select("doc_id", "text")), similarity
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the one row per group that :func:`near_duplicate_groups` marks as ``kept``, with all its columns."""
    deduplicated = deduplicate_by_id(documents)
    return exclude_by_key(
        deduplicated,
        col("doc_id"),
        _assign_groups(deduplicated, similarity).filter(~col("kept")).select("doc_id"),
    )


def _assign_groups(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    with intermediates(documents.sparkSession, "sketches") as materializer:
        schema = "doc_id long, n_shingles long, digest binary, registers binary"
        sketches = materializer(
            texts.mapInArrow(partial(_compute_sketches, similarity), schema)
        )
        is_matchable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
        by_digest = sketches.filter(is_matchable).groupBy(
            "digest", "n_shingles", "registers"
        )
        distinct_sets = materializer(by_digest.agg(F.min("doc_id").alias("doc_id")))

        labels = _DuplicateSearch(distinct_sets, similarity, materializer).components(
            texts
        )
        component = coalesce("component", "doc_id").alias("component_id")
        components = distinct_sets.join(labels, "doc_id", "left").select(
            "digest", component
        )
        labelled = (
            sketches.filter(is_matchable)
            .join(components, "digest")
            .select("doc_id", "n_shingles", "component_id")
        )
        unmatchable = sketches.filter(~is_matchable).select(
            "doc_id", "n_shingles", col("doc_id").alias("component_id")
        )
        groups = materialize(labelled.unionByName(unmatchable), "near-duplicates")
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


@dataclass(frozen=True)
class _DuplicateSearch:
    """Two-pass search over the distinct shingle ``sets``, each identified by its smallest document id."""

    sets: DataFrame
    similarity: SimilarityConfig
    keep: Materializer

    def components(self, texts: DataFrame) -> DataFrame:
        """Return ``doc_id, component`` for every set with at least one edge."""
        spokes = self._spokes()
        # Shuffle the full corpus only once. Later steps need only the documents that share a band with another.
        candidate_texts = self.keep(
            texts.join(
                prevent_broadcast(
                    _build_star_groups(spokes).select("doc_id").distinct()
                ),
                "doc_id",
                "left_semi",
            )
        )
        edges = self._links(
            _build_star_groups(spokes).distinct(),
            candidate_texts,
            groups_are_buckets=False,
        )
        labels = self._labels(edges)

        members = self._unsettled(
            spokes.select(col("bucket").alias("group"), "doc_id"), labels
        )
        if not members.filter("crowded").isEmpty():
            skewed_candidates = self.keep(
                self._hopeful(members.filter("crowded"), candidate_texts)
            )
            edges = edges.unionByName(
                self._links(
                    _build_star_groups(skewed_candidates).distinct(),
                    candidate_texts,
                    groups_are_buckets=False,
                )
            )
            labels = self._labels(edges)
            remaining = members.filter(~col("crowded")).unionByName(
                skewed_candidates, allowMissingColumns=True
            )
            members = self._unsettled(remaining.select("group", "doc_id"), labels)

        new_edges = self._links(
            members.drop("crowded"), candidate_texts, groups_are_buckets=True
        )
        return (
            labels
            if new_edges.isEmpty()
            else self._labels(edges.unionByName(new_edges))
        )

    def _spokes(self) -> DataFrame:
        """Return ``bucket, hub, doc_id`` for every bucket member except the hub, the member with the smallest id."""
        threshold = self.similarity.threshold
        # If one extra shingle drops the similarity below the threshold, the set is too small to match any other.
        is_large_enough = (
            col("n_shingles") * threshold.denominator
            >= (col("n_shingles") + 1) * threshold.numerator
        )
        sketches = self.sets.filter(is_large_enough).select("doc_id", "registers")
        members = sketches.mapInArrow(
            partial(_assign_lsh_buckets, self.similarity.per_band),
            "bucket long, doc_id long",
        )
        buckets = members.groupBy("bucket").agg(
            F.min("doc_id").alias("hub"), count("*").alias("size")
        )
        hubs = self.keep(buckets.filter(col("size") > 1).drop("size"))
        return self.keep(
            members.join(prevent_broadcast(hubs), "bucket").filter(
                col("doc_id") != col("hub")
            )
        )

    def _unsettled(self, members: DataFrame, labels: DataFrame) -> DataFrame:
        """Return the members of multi-component groups, flagging those outside the largest component as probes."""
        component = coalesce("component", "doc_id").alias("component")
        members = members.join(prevent_broadcast(labels), "doc_id", "left").select(
            "group", "doc_id", component
        )
        component_sizes = members.groupBy("group", "component").count().groupBy("group")
        largest_component = F.max(struct("count", "component"))["component"]
        groups = component_sizes.agg(
            largest_component.alias("largest"),
            (F.sum("count") - F.max("count")).alias("n_probes"),
        )
        unresolved_groups = self.keep(groups.filter(col("n_probes") > 0))
        is_probe = (col("component") != col("largest")).alias("probes")
        is_skewed = (col("n_probes") > self.similarity.tile_documents).alias("crowded")
        return self.keep(
            members.join(prevent_broadcast(unresolved_groups), "group").select(
                *members.columns, is_probe, is_skewed
            )
        )

    def _hopeful(self, skewed_members: DataFrame, texts: DataFrame) -> DataFrame:
        """Return ``group, doc_id`` for members that could still match another, with each group's shortest as ``hub``.

        Sets of sizes x and y need an overlap of ``t / (1 + t) * (x + y)``. A set's overlap is at most the number of
        shingles it shares with other components, which bounds the size of any match. Runs in linear time.
        """
        member_texts = (
            skewed_members.select("doc_id", "component")
            .distinct()
            .join(prevent_broadcast(texts), "doc_id")
        )
        schema = "shingle long, doc_id long, component long, n_shingles long"
        shingles = member_texts.mapInArrow(
            partial(_explode_shingles, self.similarity.shingle_words), schema
        )
        shingle_flags = shingles.groupBy("shingle").agg(
            (F.min("component") != F.max("component")).alias("is_shared")
        )
        shared_shingles = shingles.join(
            prevent_broadcast(self.keep(shingle_flags.filter("is_shared"))), "shingle"
        )

        (numerator, denominator), size = (
            self.similarity.threshold.as_integer_ratio(),
            col("n_shingles"),
        )
        max_match_size = (
            floor(col("count") * (numerator + denominator) / numerator) - size
        )
        size_bounds = self.keep(
            shared_shingles.groupBy("doc_id", "n_shingles")
            .count()
            .withColumn("reach", max_match_size)
        )
        candidates = skewed_members.join(
            prevent_broadcast(
                size_bounds.filter(col("count") * denominator >= size * numerator)
            ),
            "doc_id",
        )
        shortest = F.min(struct(size, "doc_id")).alias("shortest")
        max_bound = F.max("reach").alias("widest")
        with_group_bounds = candidates.join(
            self.keep(candidates.groupBy("group").agg(shortest, max_bound)), "group"
        )
        can_match = (col("reach") >= col("shortest.n_shingles")) & (
            size <= col("widest")
        )
        return with_group_bounds.filter(can_match).select(
            "group", "doc_id", col("shortest.doc_id").alias("hub")
        )

    def _links(
        self, members: DataFrame, texts: DataFrame, groups_are_buckets: bool
    ) -> DataFrame:
        """Return edges that connect each probe to every similar member of its group in another component."""
        tiles = repartition_and_sort(self._tiles(members), "tile")
        find_candidates = partial(
            _find_candidate_pairs, self.similarity, groups_are_buckets
        )
        schema = "tile long, doc_id long, component long, partners array<long>"
        candidates = self.keep(tiles.mapInArrow(find_candidates, schema))
        with_texts = repartition_and_sort(
            candidates.join(prevent_broadcast(texts), "doc_id"), "tile"
        )
        return self.keep(
            with_texts.mapInArrow(
                partial(_verify_candidate_pairs, self.similarity),
                "one long, other long",
            )
        )

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Split each group's probes and targets into blocks, with one ``tile`` per pair of blocks to compare."""
        member_sketches = self.keep(
            members.join(
                self.sets.select("doc_id", "n_shingles", "registers"), "doc_id"
            )
        )
        config = self.similarity
        block_fraction = greatest(
            col("n_shingles") / config.tile_shingles, lit(1 / config.tile_documents)
        )
        n_rows = ceil(F.sum(when(col("probes"), block_fraction)))
        n_columns = ceil(F.sum(block_fraction))
        grids = self.keep(
            member_sketches.groupBy("group").agg(
                n_rows.alias("n_rows"), n_columns.alias("n_columns")
            )
        )

        def assign_tile(row, column, as_probe: bool):
            return struct(
                xxhash64("group", row, column).alias("tile"),
                lit(as_probe).alias("as_probe"),
            )

        probe_row = hash_bucket("n_rows", "doc_id") + 1
        target_column = hash_bucket("n_columns", "doc_id") + 1
        target_tiles = transform(
            sequence(lit(1), "n_rows"),
            lambda row: assign_tile(row, target_column, False),
        )
        probe_tiles = transform(
            sequence(lit(1), "n_columns"),
            lambda column: assign_tile(probe_row, column, True),
        )
        assignments = when(col("probes"), concat(target_tiles, probe_tiles)).otherwise(
            target_tiles
        )
        return member_sketches.join(grids.dropna(), "group").select(
            *member_sketches.columns, inline(assignments)
        )

    def _labels(self, edges: DataFrame) -> DataFrame:
        vertices = edges.select(
            explode(array("one", "other")).alias("doc_id")
        ).distinct()
        labelled = self.keep(with_connected_components(vertices, "doc_id", edges))
        min_ids = self.keep(
            labelled.groupBy("component").agg(F.min("doc_id").alias("smallest"))
        )
        return labelled.join(min_ids, "component").select(
            "doc_id", col("smallest").alias("component")
        )


def _build_star_groups(spokes: DataFrame) -> DataFrame:
    """Build one group per ``hub``, with the hub as its only probe."""
    members = spokes.select(
        col("hub").alias("group"), explode(array("hub", "doc_id")).alias("doc_id")
    )
    return members.withColumns(
        {"component": col("doc_id"), "probes": col("doc_id") == col("group")}
    )


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_bytes(batches, 2**20):
        sets = ShingleSets.of(batch["text"], similarity.shingle_words)
        binary_columns = {
            "digest": _as_binary(sets.digests()),
            "registers": _as_binary(sets.registers()),
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_shingles": sets.sizes} | binary_columns
        )


def _explode_shingles(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_bytes(batches, 2**20):
        sets = ShingleSets.of(batch["text"], width)
        row_idx = arrays.parent_indices(sets.sizes)
        doc_columns = {
            name: batch[name].take(row_idx) for name in ("doc_id", "component")
        }
        yield pa.record_batch(
            {
                "shingle": sets.hashes.view(np.int64),
                **doc_columns,
                "n_shingles": sets.sizes[row_idx],
            }
        )


def _as_binary(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _unpack_registers(batch: pa.RecordBatch) -> np.ndarray:
    return (
        arrays.flatten_bytes(batch["registers"])[0]
        .view(np.uint16)
        .reshape(-1, N_REGISTERS)
    )


def _assign_lsh_buckets(
    per_band: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = band_keys(_unpack_registers(batch), per_band)
        yield pa.record_batch(
            {
                "bucket": keys.ravel(),
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), keys.shape[1]),
            }
        )


def _find_candidate_pairs(
    similarity: SimilarityConfig,
    groups_are_buckets: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield both documents of each candidate pair per tile. The probe lists the target in ``partners``."""
    for tiles in arrays.rebatch_by_group(
        batches, "tile", lambda rows: np.ones(len(rows), np.int64), 2**12
    ):
        registers = _unpack_registers(tiles)
        sizes = tiles["n_shingles"].to_numpy()
        group = tiles["group"].to_numpy()
        buckets = band_keys(registers, similarity.per_band)
        adjacency = {}
        members = list(
            zip(
                *(
                    tiles[name].to_numpy().tolist()
                    for name in ("tile", "doc_id", "component")
                )
            )
        )
        for left, right in _iter_probe_target_pairs(tiles):
            if groups_are_buckets:
                # A pair may share several bands, so compare it only in the first one.
                is_first_band = (
                    buckets[left, np.argmax(buckets[left] == buckets[right], axis=1)]
                    == group[left]
                )
                left = left[is_first_band]
                right = right[is_first_band]
            is_candidate = _may_be_similar(
                similarity, registers[left], registers[right], sizes[left], sizes[right]
            )
            for probe, target in zip(
                left[is_candidate].tolist(), right[is_candidate].tolist()
            ):
                adjacency.setdefault(members[probe], []).append(members[target][1])
                adjacency.setdefault(members[target], [])
        if adjacency:
            columns = dict(
                zip(("tile", "doc_id", "component"), np.array(list(adjacency)).T)
            )
            yield pa.record_batch(
                columns
                | {"partners": pa.array(adjacency.values(), pa.list_(pa.int64()))}
            )


def _iter_probe_target_pairs(
    tiles: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of row indices for probe-target pairs in the same tile but different components."""
    tile, doc_id, component, is_probe, on_probe_side = (
        tiles[name].to_numpy(zero_copy_only=False)
        for name in ("tile", "doc_id", "component", "probes", "as_probe")
    )
    probe_rows = np.flatnonzero(on_probe_side)
    target_rows = np.flatnonzero(~on_probe_side)
    starts, ends = (
        np.searchsorted(tile[target_rows], tile[probe_rows], side)
        for side in ("left", "right")
    )
    counts = ends - starts
    for chunk in arrays.slices_by_weight(counts, _PAIRS_PER_BATCH):
        left = np.repeat(probe_rows[chunk], counts[chunk])
        right = target_rows[arrays.ragged_ranges(starts[chunk], counts[chunk])]
        should_compare = (component[left] != component[right]) & (
            ~is_probe[right] | (doc_id[left] < doc_id[right])
        )
        yield left[should_compare], right[should_compare]


def _may_be_similar(
    similarity: SimilarityConfig,
    left: np.ndarray,
    right: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
) -> np.ndarray:
    numerator, denominator = similarity.threshold.as_integer_ratio()
    passes_size_filter = (
        np.minimum(left_sizes, right_sizes) * denominator
        >= np.maximum(left_sizes, right_sizes) * numerator
    )
    estimate, n_buckets = estimate_jaccard(left, right, left_sizes, right_sizes)
    threshold = numerator / denominator
    error_margin = similarity.standard_errors * np.sqrt(
        threshold * (1 - threshold) / n_buckets
    )
    return passes_size_filter & (estimate >= threshold - error_margin)


def _verify_candidate_pairs(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield, for each tile, a spanning forest of the pairs whose exact Jaccard similarity meets the threshold."""
    numerator, denominator = similarity.threshold.as_integer_ratio()
    for tiles in arrays.rebatch_by_group(
        batches, "tile", lambda rows: arrays.byte_lengths(rows["text"]), 2**20
    ):
        sets = ShingleSets.of(tiles["text"], similarity.shingle_words)
        tile, doc_id, component = (
            tiles[name].to_pylist() for name in ("tile", "doc_id", "component")
        )
        row_by_member = {member: row for row, member in enumerate(zip(tile, doc_id))}
        component_roots = {}
        parents = [
            component_roots.setdefault(key, row)
            for row, key in enumerate(zip(tile, component))
        ]
        edges = []
        for left, candidate_ids in enumerate(
            tiles["partners"].to_numpy(zero_copy_only=False)
        ):
            for right in (
                row_by_member[tile[left], candidate_id]
                for candidate_id in candidate_ids.tolist()
            ):
                left_root = _find_root(parents, left)
                right_root = _find_root(parents, right)
                if left_root != right_root:
                    intersection_size, union_size = sets.overlap(left, right)
                    if intersection_size * denominator >= union_size * numerator:
                        parents[right_root] = left_root
                        edges.append((doc_id[left], doc_id[right]))
        yield pa.record_batch(
            dict(zip(("one", "other"), np.array(edges, np.int64).reshape(-1, 2).T))
        )


def _find_root(parents: list[int], node: int) -> int:
    while parents[node] != node:
        parents[node] = parents[parents[node]]
        node = parents[node]
    return node
