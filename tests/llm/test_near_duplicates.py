import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fleetgauge.functions.graphs import local_component_roots
from fleetgauge.llm import near_duplicates
from fleetgauge.llm.chosen_path import ChosenPath, candidate_edges
from fleetgauge.llm.components import connected_components
from fleetgauge.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from fleetgauge.llm.queries import near_duplicate_report, read_table
from fleetgauge.llm.shingles import signature
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    collect_and_check,
    make_documents_df,
    prose,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def shingles(text: str | None, shingle_size: int) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return {tuple(words[start : start + shingle_size]) for start in starts}


def reference_connected_components(vertices, edges) -> dict[int, int]:
    components = {vertex: {vertex} for vertex in vertices}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {vertex: min(component) for vertex, component in components.items()}


def brute_force_duplicate_groups(
    rows, shingle_size: int, threshold_pct: int
) -> Counter:
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}

    def meets_jaccard_threshold(a: set, b: set) -> bool:
        overlap = len(a & b)
        return overlap > 0 and 100 * overlap >= threshold_pct * (
            len(a) + len(b) - overlap
        )

    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b])
    ]
    component_ids = reference_connected_components(shingle_sets, edges)
    return Counter(
        (n, len(shingle_sets[n]), component_ids[n], component_ids[n] == n)
        for n in shingle_sets
    )


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"w{rng.random()}"
    return " ".join(words)


def test_dense_clusters_chains_and_borderline_pairs_match_brute_force(spark):
    rng = random.Random(3)
    numeric_words = [str(n) for n in range(23)]
    dense_cluster = [
        apply_random_edits(prose(1, 150), rng.randint(0, 5), rng) for _ in range(160)
    ]
    chain = [prose(2, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    borderline = [
        " ".join(numeric_words[:19]),
        " ".join(numeric_words[:22]),
        " ".join(numeric_words[5:]),
    ]
    shared_passage = [f"{prose(3, 90)} {prose(n, 20)}" for n in range(10, 40)]
    short_texts = ["a b", "A  b", "b a", "É", "é", "", None, "x x x x", "x x x"]
    texts = dense_cluster + chain + borderline + shared_passage + short_texts
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    small_block_config = SimilarityConfig(
        3, 0.85, ChosenPath(node_limit=8), block_texts=12
    )
    groups_df = near_duplicate_groups(
        make_documents_df(spark, rows), small_block_config
    )
    assert row_multiset(groups_df, *COLUMNS) == brute_force_duplicate_groups(
        rows, 3, 85
    )


def test_comparison_count_is_linear_for_template_just_below_threshold(
    spark, monkeypatch
):
    def fill_template(doc_id: int, num_unique_words: int) -> str:
        return " ".join(
            [*map(str, range(87)), *(f"{doc_id}.{n}" for n in range(num_unique_words))]
        )

    # The template has 85 shingles, so two texts are near-duplicates if together they add at most 15.
    rows = list(enumerate(map(fill_template, range(303), [9, 10] * 150 + [6, 7, 8])))
    original_confirmed = near_duplicates._confirmed
    comparison_counts = []

    def confirmed_spy(left, right, similarity):
        comparison_counts.append(left.union(right).count())
        return original_confirmed(left, right, similarity)

    monkeypatch.setattr(near_duplicates, "_confirmed", confirmed_spy)
    groups_df = near_duplicate_groups(
        make_documents_df(spark, rows), SimilarityConfig(3, 0.85, block_texts=10)
    )
    assert row_multiset(groups_df, *COLUMNS) == brute_force_duplicate_groups(
        rows, 3, 85
    )
    assert sum(comparison_counts) < 5 * len(rows)


def test_near_duplicate_report_matches_brute_force(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert row_multiset(
        near_duplicate_report(spark, sample_dir), *COLUMNS
    ) == brute_force_duplicate_groups(rows, 3, 85)


def test_chosen_path_reaches_target_recall(spark):
    hashes = np.random.default_rng(4).integers(2**63, size=(1500, 100), dtype=np.uint64)
    signatures = [
        signature(subset) for row in hashes for subset in (row[:90], row[10:])
    ]
    signatures_df = spark.createDataFrame(
        pa.table({"vertex": range(3000), "signature": signatures})
    )
    edges = (
        candidate_edges(signatures_df, 0.8, ChosenPath(0.9, tokens_per_level=(7,)))
        .distinct()
        .collect()
    )
    assert all(edge.vertex == edge.root + 1 for edge in edges)
    assert 0.88 < len(edges) / 1500 < 0.96


def test_higher_recall_or_lower_threshold_requires_more_trees():
    assert (
        ChosenPath(0.9).trees(0.85) < ChosenPath().trees(0.85) < ChosenPath().trees(0.8)
    )
    assert ChosenPath().trees(1.0) == 1
    with pytest.raises(ValueError):
        ChosenPath(recall=1.0)


def test_connected_components_match_reference_on_path_and_random_edges(
    spark, monkeypatch
):
    monkeypatch.setattr("fleetgauge.llm.components.EDGES_PER_GROUP", 10)
    rng = random.Random(5)
    edges = [(n + 1, n) for n in range(20)]
    edges += [
        tuple(sorted(rng.sample(range(30, 150), 2), reverse=True)) for _ in range(70)
    ]
    expected = reference_connected_components(range(150), edges)
    assert local_component_roots(150, *np.array(edges).T).tolist() == list(
        expected.values()
    )
    components_df = connected_components(
        spark.createDataFrame(edges, "vertex long, root long")
    )
    assert sorted(components_df.collect()) == [
        pair for pair in expected.items() if pair[0] != pair[1]
    ]


def test_keeps_one_document_per_group_with_edge_case_rows(spark):
    long_near_duplicate = apply_random_edits(prose(5, 30_000), 300, random.Random(6))
    extra_rows = [
        (5000, long_near_duplicate),
        (None, prose(1, 30)),
        (1004, "two"),
        (7, None),
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, EDGE_CASE_ROWS + extra_rows)
    )
    assert row_multiset(deduplicated_df, "doc_id", "text") == Counter(
        {*EDGE_CASE_ROWS, *extra_rows[2:]}
    )


def test_empty_input_produces_no_groups(spark):
    assert not collect_and_check(near_duplicate_groups(make_documents_df(spark, [])))
