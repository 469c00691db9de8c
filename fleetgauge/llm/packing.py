"""Packs documents into training sequences in document id order.

The corpus is range-partitioned into runs of consecutive documents, which Spark packs in parallel.
Within each run, dynamic programming chooses the sequence boundaries that minimize the combined
cost of padding and splitting documents.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    sorted_distinct,
)
from fleetgauge.llm.tasks import CHUNK_BYTES, WorkerSingleton
from fleetgauge.llm.tokens import Encoder, read_tokenizer
from fleetgauge.llm.words import unflatten_strings

# Run boundaries come from a sample of ids capped at 8 MB. Past that cap, runs get longer.
MAX_SAMPLED_IDS = 1 << 20
SAMPLED_IDS_PER_RUN = 16

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "token_ids binary"
)


@dataclass(frozen=True)
class PackingConfig:
    """Settings for packing sequences of ``capacity`` tokens, with ``end_id`` after every document.

    Costs are measured in padding tokens. A cut between documents is free, one after a sentence or
    line costs ``sentence_penalty``, and one inside a sentence costs ``inner_penalty``. Mid-sentence
    cuts are allowed every ``inner_step`` tokens. Runs average ``run_bytes`` of text, which is also
    the approximate limit on how much is optimized at once.
    """

    capacity: int = 1024
    end_id: int = 0
    sentence_penalty: int = 8
    inner_penalty: int = 48
    inner_step: int = 32
    run_bytes: int = CHUNK_BYTES


def find_optimal_cuts(
    positions: list[int], penalties: list[int], capacity: int
) -> list[int]:
    """Return the minimum-cost cut positions, at most ``capacity`` apart, including both endpoints.

    A window from ``i`` to ``j`` costs its padding ``capacity - (positions[j] - positions[i])`` plus
    ``penalties[j]``. The best predecessor of ``j`` is therefore the ``i`` within ``capacity`` that
    minimizes ``cost[i] + positions[i]``, which a monotonic queue keeps at its front. Ties go to the
    latest position.
    """
    queue = deque([(positions[0], positions[0], 0)])
    predecessors = [0]
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - capacity:
            queue.popleft()
        adjusted_cost, _, best_idx = queue[0]
        adjusted_cost += capacity + penalties[index]
        predecessors.append(best_idx)
        while queue[-1][0] >= adjusted_cost:
            queue.pop()
        queue.append((adjusted_cost, position, index))
    cuts = [len(positions) - 1]
    while cuts[-1]:
        cuts.append(predecessors[cuts[-1]])
    return [positions[index] for index in reversed(cuts)]


def _candidate_cuts(
    doc_bounds: np.ndarray, sentence_ends: np.ndarray, packing: PackingConfig
) -> tuple[list[int], list[int]]:
    penalties = np.full(doc_bounds[-1] + 1, -1, np.int32)
    penalties[sentence_ends] = packing.sentence_penalty
    penalties[doc_bounds] = 0
    boundaries = np.flatnonzero(penalties >= 0)
    step = min(packing.inner_step, packing.capacity)
    n_inner_cuts = (np.diff(boundaries) - 1) // step
    steps = concat_ranges(np.ones_like(n_inner_cuts), n_inner_cuts)
    penalties[
        boundaries[segment_ids(lengths_to_offsets(n_inner_cuts))] + step * steps
    ] = packing.inner_penalty
    positions = np.flatnonzero(penalties >= 0)
    return positions.tolist(), penalties[positions].tolist()


def _pack(
    docs: pa.Table, first_id: int, encoder: Encoder, packing: PackingConfig
) -> pa.RecordBatch:
    token_ids, bounds, sentence_ends = encoder.encode(docs["text"].combine_chunks())
    token_ids = np.insert(token_ids, bounds[1:], packing.end_id).astype(
        "<u4", copy=False
    )
    sentence_ends = sentence_ends + np.searchsorted(bounds[1:], sentence_ends, "right")
    bounds = bounds + np.arange(len(bounds))
    cuts = np.array(
        find_optimal_cuts(
            *_candidate_cuts(bounds, sentence_ends, packing), packing.capacity
        )
    )

    piece_bounds = sorted_distinct(np.append(bounds, cuts))
    doc_idx, seq_idx = (
        np.searchsorted(ends, piece_bounds[:-1], "right") - 1 for ends in (bounds, cuts)
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].combine_chunks().take(doc_idx),
            "start": piece_bounds[:-1] - bounds[doc_idx],
            "length": np.diff(piece_bounds),
            "doc_tokens": np.diff(bounds)[doc_idx],
            "sequence_id": first_id + seq_idx,
            "offset": piece_bounds[:-1] - cuts[seq_idx],
            "token_ids": unflatten_strings(token_ids, 4 * piece_bounds).cast(
                pa.binary()
            ),
        }
    )


def _rebatch_by_size(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Regroup documents into tables of about ``target_bytes``, regardless of input batching."""
    pending, pending_bytes = [], 0
    for batch in batches:
        start = 0
        for row, size in enumerate(batch["size"].to_numpy()):
            if pending_bytes >= target_bytes:
                yield pa.Table.from_batches([*pending, batch[start:row]])
                pending, pending_bytes, start = [], 0, row
            pending_bytes += size
        pending.append(batch[start:])
    if pending_bytes:
        yield pa.Table.from_batches(pending)


def _range_partition_docs(docs: DataFrame, run_bytes: int) -> DataFrame:
    """Range-partition documents by id into sorted partitions of similar size, one per ``run``.

    Ids are sampled by hash, with probability proportional to document size. Unlike Spark's range
    partitioning, this balances partitions by bytes and is deterministic.
    """
    sample_key = (F.xxhash64("doc_id") / 2.0**64 + 0.5) * run_bytes / F.col("size")
    candidates = docs.select("doc_id", sample_key.alias("draw")).filter(
        F.col("draw") < SAMPLED_IDS_PER_RUN
    )
    sample = (
        candidates.dropna()
        .orderBy("draw", "doc_id")
        .limit(MAX_SAMPLED_IDS)
        .select("doc_id")
    )
    bounds = sorted_distinct(sample.toArrow()[0].to_numpy())[::SAMPLED_IDS_PER_RUN][1:]
    broadcast_bounds = docs.sparkSession.sparkContext.broadcast(bounds)

    def assign_partition(doc_ids: pa.Array) -> pa.Array:
        doc_ids = doc_ids.fill_null(np.iinfo(np.int64).min).to_numpy()
        return pa.array(
            np.searchsorted(broadcast_bounds.value, doc_ids, "right"), pa.int32()
        )

    runs = docs.withColumn("run", F.arrow_udf(assign_partition, "int")("doc_id"))
    return runs.repartitionById(len(bounds) + 1, "run").sortWithinPartitions(
        "doc_id", "text"
    )


def pack_documents(
    docs: DataFrame,
    packing: PackingConfig = PackingConfig(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece.

    A piece covers ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``, and
    is placed at ``offset`` in sequence ``sequence_id``. ``token_ids`` holds the tokens as
    little-endian uint32 values. Sequence ids increase with document ids, with gaps between runs.

    A null or empty text has only the end token, and a long text spans as many sequences as needed.
    Null ids sort first, ties are ordered by text, and duplicate rows are packed separately.
    Other columns are ignored. Empty input produces no rows.
    """
    encoder = WorkerSingleton(
        docs.sparkSession, Encoder, read_tokenizer(tokenizer_path)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = 0
        for chunk in _rebatch_by_size(batches, packing.run_bytes):
            first_id = max(next_sequence_id, chunk["run"][0].as_py() << 32)
            pieces = _pack(chunk, first_id, encoder.get(), packing)
            next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
            yield pieces

    doc_bytes = F.zeroifnull(F.octet_length("text")).cast("long") + 8
    sized_docs = docs.select(
        F.col("doc_id").cast("long"), "text", doc_bytes.alias("size")
    )
    return _range_partition_docs(sized_docs, packing.run_bytes).mapInArrow(
        pack_partition, _PIECE_SCHEMA
    )


def padded_sequences(
    pieces: DataFrame, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Assemble pieces into training sequences, with ``token_ids`` padded to capacity using the
    end token and ``piece_lengths`` giving the attention mask boundaries."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(packing.end_id.to_bytes(4, "little"))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.rpad(token_ids, F.lit(4 * packing.capacity), padding).alias("token_ids"),
            F.col("pieces.length").alias("piece_lengths"),
        )
    )
