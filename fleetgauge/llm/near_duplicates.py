"""Groups near-duplicate documents by the Jaccard similarity of their shingle sets.

1. Documents with identical sets are deduplicated into one vertex, so copies add no comparisons.
2. Chosen-path trees group candidate vertices into neighbourhoods.
3. Edges are verified on the full sets, in tiles of bounded size. A text is usually shuffled to one
   tile, regardless of how many trees and candidate pairs it appears in.
4. The connected components of the verified edges are the duplicate groups.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.graphs import local_component_roots
from fleetgauge.llm.chosen_path import ChosenPath, candidate_edges
from fleetgauge.llm.components import connected_components, with_root
from fleetgauge.llm.frames import materialize, unwrap_rows, wrap_rows
from fleetgauge.llm.shingles import (
    fingerprint,
    intersection_sizes,
    shingle_sets,
    signature,
)
from fleetgauge.llm.tasks import map_text_chunks

# A shingle count record takes 48 bytes and a word about 6, so counting a text's shingles shuffles
# as much data as replicating it to this many tiles. Both strategies produce the same edges.
_TILES_PER_COUNT = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their shingle sets is at least ``threshold``.

    A tile compares two blocks, each limited to roughly ``block_texts`` texts and ``block_shingles``
    shingles.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    search: ChosenPath = ChosenPath()
    block_texts: int = 400
    block_shingles: int = 400_000

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(str(self.threshold))


def _row_key() -> Column:
    """Build a compact row key from the id and text hash that sorts by id, nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("lacks_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def _compute_sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_texts(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, shingle_words)
        columns = {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "fingerprint": pa.array(map(fingerprint, sets), pa.binary()),
            "signature": pa.array(map(signature, sets), pa.list_(pa.int32())),
        }
        return pa.record_batch(columns).to_struct_array()

    schema = "n_shingles long, fingerprint binary, signature array<int>"
    sketches = docs.select(
        _row_key().alias("identity"),
        map_text_chunks(sketch_texts, F.col("text"), schema).alias("sketch"),
    ).select("identity", "sketch.*")
    empty_doc_key = F.when(
        F.col("n_shingles") == 0, F.to_json("identity").cast("binary")
    )
    sketches = sketches.withColumn(
        "fingerprint", F.coalesce(empty_doc_key, "fingerprint")
    )
    return materialize(sketches, "sketches")


def _distinct_sets(sketches: DataFrame) -> DataFrame:
    """Return one vertex per distinct shingle set, with the ``identity`` of its first document."""
    sets = sketches.groupBy("fingerprint").agg(
        F.min(F.struct("identity", "n_shingles", "signature")).alias("first")
    )
    vertex = F.monotonically_increasing_id().alias("vertex")
    return materialize(sets.select(vertex, "fingerprint", "first.*"), "sets")


def _block_counts(
    members: DataFrame, similarity: SimilarityConfig, name: str
) -> DataFrame:
    """Return the number of blocks needed for each neighbourhood, in column ``name``."""
    min_size = F.lit(similarity.block_shingles // similarity.block_texts)
    n_blocks = F.ceil(
        F.sum(F.greatest("n_shingles", min_size)) / similarity.block_shingles
    )
    return materialize(
        members.groupBy("neighbourhood").agg(n_blocks.alias(name)), "blocks"
    )


def _replicate_to_tiles(
    members: DataFrame, is_left: bool, block_id: Column, n_other_blocks: Column
) -> DataFrame:
    """Replicate each member to the tiles pairing ``block_id`` with each block on the other side."""
    tile = F.array(
        "neighbourhood", *((block_id, "other") if is_left else ("other", block_id))
    )
    replicated = members.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_other_blocks - 1))
    )
    return replicated.select(
        tile.alias("tile"), F.lit(is_left).alias("is_left"), "vertex", "text"
    )


def _confirmed(
    left: DataFrame, right: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the two sides of each tile and return vertex-to-root edges connecting the matches."""
    threshold = similarity.exact_threshold

    def verify_tile(tile: pa.Table) -> pa.Table:
        vertices, row_idx, inverse = np.unique(
            tile["vertex"], return_index=True, return_inverse=True
        )
        sets = shingle_sets(
            tile["text"].take(row_idx).combine_chunks(), similarity.shingle_words
        )
        is_left = tile["is_left"].to_numpy()
        sizes = np.array(list(map(len, sets)))
        left_idx = inverse[is_left]
        right_idx = inverse[~is_left]
        intersection = intersection_sizes(sets, left_idx, right_idx)
        union = sizes[left_idx, None] + sizes[right_idx] - intersection
        i, j = np.nonzero(
            intersection * threshold.denominator >= union * threshold.numerator
        )
        roots = vertices[
            local_component_roots(len(vertices), left_idx[i], right_idx[j])
        ]
        return pa.table({"vertex": vertices, "root": roots}).filter(vertices != roots)

    return (
        left.union(right)
        .groupBy("tile")
        .applyInArrow(verify_tile, "vertex long, root long")
    )


def _filter_typical_members(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members with too many shingles that are unique within their neighbourhood.

    Given two sets, take the one with fewer unique shingles: ``n_unique`` out of ``n``. Their
    similarity is at most ``(n - n_unique) / (n + n_unique)``, so every edge has an endpoint for
    which this upper bound meets the threshold.
    """

    def compute_shingles(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, similarity.shingle_words)
        return pa.array(
            (hashes.view(np.int64) for hashes in sets), pa.list_(pa.int64())
        )

    shingle = F.explode(
        map_text_chunks(compute_shingles, F.col("text"), "array<long>")
    ).alias("shingle")
    unique_shingles = (
        members.select("neighbourhood", "vertex", "n_shingles", shingle)
        .groupBy("neighbourhood", "shingle")
        .agg(F.count("*"), F.min("vertex"), F.min("n_shingles"))
        .toDF("neighbourhood", "shingle", "holders", "vertex", "n_shingles")
        .filter(F.col("holders") == 1)
    )
    n = F.col("n_shingles")
    n_unique = F.col("count")
    threshold = similarity.exact_threshold
    is_outlier = (n - n_unique) * threshold.denominator < (
        n + n_unique
    ) * threshold.numerator
    outliers = (
        unique_shingles.groupBy("vertex", "n_shingles").count().filter(is_outlier)
    )
    return members.join(
        materialize(outliers.select("vertex"), "unusual"), "vertex", "left_anti"
    )


def _select_vertex_cover(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Select a small vertex cover of the edges between different ``component`` values.

    The members outside a neighbourhood's largest component form a valid cover. So do its typical
    (non-outlier) members, which are far fewer when many texts fill one template with unique words.
    """
    sizes = members.groupBy("neighbourhood", "component").count()
    largest = sizes.groupBy("neighbourhood").agg(
        F.max_by("component", "count").alias("component")
    )
    default_cover = members.join(
        materialize(largest.select("component"), "largest"), "component", "left_anti"
    )
    fragmented = _block_counts(default_cover, similarity, "outer").filter(
        F.col("outer") > _TILES_PER_COUNT
    )
    if fragmented.isEmpty():
        return default_cover
    typical = _filter_typical_members(
        members.join(fragmented, "neighbourhood", "left_semi"), similarity
    )
    cover_sizes = fragmented.join(
        _block_counts(typical, similarity, "inner"), "neighbourhood", "left"
    )
    templated = cover_sizes.filter(F.zeroifnull("inner") < F.col("outer"))
    return typical.join(templated, "neighbourhood", "left_semi").unionByName(
        default_cover.join(templated, "neighbourhood", "left_anti")
    )


def _exact_components(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the exact connected components within each neighbourhood as vertex-to-root edges.

    The first block of a neighbourhood is compared with all its blocks. This fully resolves a small
    neighbourhood and connects a huge group of near-duplicates in linear time. In a large one, a
    vertex cover of the potentially missing edges is then compared with all remaining members, so
    no match is missed.
    """

    def assign_block(count_col: str) -> Column:
        return F.pmod(F.xxhash64("vertex"), count_col)

    members = members.join(
        _block_counts(members, similarity, "blocks"), "neighbourhood"
    )
    pivots = _replicate_to_tiles(
        members.filter(assign_block("blocks") == 0), True, F.lit(0), F.col("blocks")
    )
    candidates = _replicate_to_tiles(members, False, assign_block("blocks"), F.lit(1))
    components = connected_components(_confirmed(pivots, candidates, similarity))

    remaining = materialize(
        with_root(members.filter(assign_block("blocks") > 0), components, "component"),
        "unsettled",
    )
    if remaining.isEmpty():
        return components
    cover = _select_vertex_cover(remaining, similarity)
    counts = _block_counts(cover, similarity, "outer")
    left = _replicate_to_tiles(
        cover.join(counts, "neighbourhood"),
        True,
        assign_block("outer"),
        F.col("blocks"),
    )
    right = _replicate_to_tiles(
        remaining.join(counts, "neighbourhood"),
        False,
        assign_block("blocks"),
        F.col("outer"),
    )
    return connected_components(components.union(_confirmed(left, right, similarity)))


def _select_representatives(
    docs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Map each ``fingerprint`` to its first ``identity`` and group representative (``keeper``)."""
    sets = _distinct_sets(sketches)
    non_empty = sets.filter(F.col("n_shingles") > 0)
    candidates = connected_components(
        candidate_edges(non_empty, similarity.threshold, similarity.search)
    )
    candidates = candidates.union(candidates.select("root", "root").distinct()).toDF(
        "vertex", "neighbourhood"
    )
    members = (
        sets.select("vertex", "identity", "n_shingles")
        .join(candidates, "vertex")
        .join(docs.select(_row_key().alias("identity"), "text"), "identity")
        .dropDuplicates(["identity"])
    )
    components = _exact_components(
        materialize(members.drop("identity"), "members"), similarity
    )

    grouped = with_root(
        sets.select("vertex", "fingerprint", "identity"), components, "component"
    )
    grouped = materialize(grouped.drop("vertex"), "components")
    representatives = materialize(
        grouped.groupBy("component").agg(F.min("identity").alias("keeper")), "firsts"
    )
    return grouped.join(representatives, "component").drop("component")


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and only that document is kept.
    The threshold is inclusive. Texts are compared in full, regardless of length.

    A null text or one without words matches nothing. Duplicate rows all get the same result.
    Null ids sort last, and different texts with the same id are treated as different documents.
    Other columns are ignored. Empty input produces no rows.
    """
    sketches = _compute_sketches(docs, similarity.shingle_words)
    representatives = _select_representatives(docs, sketches, similarity).drop(
        "identity"
    )
    return sketches.join(representatives, "fingerprint").select(
        "identity.doc_id",
        "n_shingles",
        F.col("keeper.doc_id").alias("component_id"),
        (F.col("identity") == F.col("keeper")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row, with all columns, per document kept by :func:`near_duplicate_groups`."""
    representatives = _select_representatives(
        docs, _compute_sketches(docs, similarity.shingle_words), similarity
    )
    # A string join key, unlike a struct, lets the join and deduplication share one shuffle.
    retained_keys = representatives.filter("identity = keeper").select(
        F.to_json("identity").alias("key")
    )
    retained = wrap_rows(docs, key=F.to_json(_row_key())).join(
        retained_keys, "key", "left_semi"
    )
    return unwrap_rows(retained.dropDuplicates(["key"]))
