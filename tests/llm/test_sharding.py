from bisect import bisect_left
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetgauge.llm.queries import shard_manifest
from fleetgauge.llm.sharding import HashRing, assign_shards, plan_overflow, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    collect_and_check,
    make_documents_df,
    uses_python_workers,
)


def loads(rows: list[dict]) -> Counter:
    """Return the row count per shard, asserting that each shard's slots are contiguous from 0."""
    counts = Counter(row["shard"] for row in rows)
    slots = sorted((row["shard"], row["slot"]) for row in rows)
    assert slots == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]
    return counts


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 3)), max_size=20))
def test_overflow_skips_only_full_shards(arcs):
    key_counts, shards = map(list, zip(*arcs, *((0, shard) for shard in range(4))))
    capacities = HashRing(4, slack=0.2).capacities(sum(key_counts))
    plan = plan_overflow(key_counts, shards, capacities)
    shard_loads = Counter()
    for count, placements in zip(key_counts, plan):
        for placement, end in zip(
            placements,
            [*(next_placement.rank for next_placement in placements[1:]), count],
        ):
            shard_loads[placement.shard] += end - placement.rank
    assert shard_loads.total() == sum(key_counts) and all(
        shard_loads[n] <= capacities[n] for n in range(4)
    )
    for arc, placements in enumerate(plan):
        for placement in placements:
            *skipped_shards, final_shard = (
                shards[(arc + hop) % len(shards)] for hop in range(placement.hops + 1)
            )
            assert final_shard == placement.shard and all(
                shard_loads[n] == capacities[n] for n in skipped_shards
            )


def test_assigned_shard_matches_ring_position_plus_hops(spark):
    ring = HashRing(7, virtual_nodes=4)
    positions, shards = ring.points(spark)
    docs_df = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.xxhash64("id").alias("hash")
    )
    rows = collect_and_check(assign_shards(docs_df, ring))
    assert set(loads(rows).values()) == {428, 429}
    for row in rows:
        assert (
            row["shard"]
            == shards[(bisect_left(positions, row["hash"]) + row["hops"]) % 28]
        )


def test_growth_reassigns_few_keys_and_repartitioning_reassigns_none(spark):
    docs_df = spark.range(20_000).toDF("doc_id")

    def get_assignments(df, ring: HashRing) -> set:
        return set(row_multiset(assign_shards(df, ring), "doc_id", "shard"))

    baseline = get_assignments(docs_df, HashRing(20))
    assert get_assignments(docs_df.repartition(7), HashRing(20)) == baseline
    assert len(baseline - get_assignments(docs_df, HashRing(21))) < 3 * 20_000 / 21
    assert (
        len(
            baseline - get_assignments(spark.range(20_100).toDF("doc_id"), HashRing(20))
        )
        < 400
    )


def test_hot_key_overflow_respects_shard_capacity(spark):
    source_col = (
        F.when(F.col("id") % 3 == 0, None).otherwise(F.col("id") % 500).alias("source")
    )
    docs_df = spark.range(3000).select(F.col("id").alias("doc_id"), source_col)
    counts = loads(
        collect_and_check(
            assign_shards(docs_df, HashRing(10, slack=0.25), key="source")
        )
    )
    assert counts.total() == 3000 and max(counts.values()) == 375


def test_edge_case_rows_are_written_exactly_once(spark, tmp_path):
    sharded_df = assign_shards(make_documents_df(spark, EDGE_CASE_ROWS), HashRing(5))
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert row_multiset(written_df, "doc_id", "text") == Counter(EDGE_CASE_ROWS)
    assert set(loads(collect_and_check(written_df)).values()) == {2, 3}
    assert not collect_and_check(
        assign_shards(make_documents_df(spark, []), HashRing(5))
    )


@pytest.mark.parametrize("settings", [(0,), (4, 0), (4, 8, -0.1), (10_000, 128)])
def test_rejects_invalid_ring_settings(settings):
    with pytest.raises(ValueError):
        HashRing(*settings)


def test_manifest_is_balanced_without_python_workers(spark, sample_dir):
    manifest_df = shard_manifest(spark, sample_dir)
    assert not uses_python_workers(manifest_df)
    counts = loads(collect_and_check(manifest_df))
    assert (
        sorted(counts) == list(range(40))
        and max(counts.values()) - min(counts.values()) <= 1
    )
