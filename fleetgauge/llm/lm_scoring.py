"""Scores texts with a distributed, unpruned n-gram language model trained on the corpus.

1. Texts are encoded as blocks of token ids.
2. For each n-gram length, each block's distinct n-grams and training counts are hash-partitioned
   into shards. Each shard sums the counts and returns the totals to the blocks. A frequent n-gram
   therefore costs only one entry per block.
3. Each block builds a backoff automaton from its own n-grams and uses it to score its texts.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import lengths_to_offsets, run_start_mask, stable_argsort
from fleetgauge.llm.backoff_automaton import (
    END_TOKEN,
    BackoffAutomaton,
    NgramLevel,
    Smoothing,
    build_ngram_levels,
)
from fleetgauge.llm.frames import materialize
from fleetgauge.llm.tasks import CHUNK_BYTES, text_chunks
from fleetgauge.llm.words import split_words

TOKENS_PER_SHARD = 500_000

_END_KEY = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_SCHEMA = (
    "doc_ids array<long>, is_training array<boolean>, lengths array<long>, "
    "tokens long, train_tokens long, stream binary, token_keys binary"
)
_SCORE_SCHEMA = (
    "doc_id long, is_training boolean, n_tokens long, n_known long, "
    "unigram_score double, score double"
)


def _encode_byte_planes(values: np.ndarray, dtype: str) -> bytes:
    """Serialize with byte-stream-split encoding, which compresses far better in the shuffle."""
    return values.astype(dtype).view(np.uint8).reshape(len(values), -1).T.tobytes()


def _decode_byte_planes(encoded: pa.Array | pa.ChunkedArray, dtype: str) -> np.ndarray:
    """Decode byte-stream-split buffers into a single concatenated array."""
    width = np.dtype(dtype).itemsize
    parts = [b"", *encoded.to_numpy(zero_copy_only=False)]
    planes = np.hstack(
        [np.frombuffer(part, np.uint8).reshape(width, -1) for part in parts]
    )
    return planes.T.copy().view(dtype).ravel()


def _build_block(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Tokenize a batch of documents into a single-row block."""
    words = split_words(docs["text"])
    lengths = np.diff(words.bounds) + 1
    train_mask = docs["is_training"].to_numpy(zero_copy_only=False)
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
            "is_training": [train_mask],
            "lengths": [lengths],
            "tokens": [lengths.sum()],
            "train_tokens": [lengths[train_mask].sum()],
            "stream": [
                _encode_byte_planes(
                    np.insert(words.codes + 1, words.bounds, END_TOKEN), "<u4"
                )
            ],
            "token_keys": [
                _encode_byte_planes(
                    np.append(_END_KEY, words.vocabulary_hashes()), "<u8"
                )
            ],
        }
    )


def _blocks(docs: DataFrame, is_training: Column, block_bytes: int) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _build_block(batch[rows])
                for rows in text_chunks(batch["text"], block_bytes)
            )

    train_flag = F.coalesce(is_training, F.lit(False)).alias("is_training")
    blocks = docs.select(F.col("doc_id").cast("long"), "text", train_flag).mapInArrow(
        encode, _BLOCK_SCHEMA
    )
    return materialize(
        blocks.withColumn("block", F.monotonically_increasing_id()), "token-blocks"
    )


def _levels(block: pa.RecordBatch | pa.Table, order: int) -> list[NgramLevel]:
    stream = _decode_byte_planes(block["stream"], "<u4").astype(np.int64)
    return list(
        build_ngram_levels(
            stream, _decode_byte_planes(block["token_keys"], "<u8"), order
        )
    )


def _get_block_array(block: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    return block[name][0].values.to_numpy(zero_copy_only=False)


def _shard_order(level: NgramLevel) -> np.ndarray:
    """Return the indices that sort a block's n-grams by shard. Each shard covers a key range."""
    return stable_argsort((level.keys >> 32).astype(np.int64))


def _total_counts(blocks: DataFrame, length: int, n_shards: int) -> DataFrame:
    """Return the corpus-wide ``counts`` of n-grams of ``length``, per block and shard.

    The ``distinct`` column sums to the number of distinct n-grams seen in training.
    """

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            level = _levels(block, length)[-1]
            if not len(level.keys):
                continue
            train_mask = np.repeat(
                _get_block_array(block, "is_training"),
                _get_block_array(block, "lengths"),
            )
            counts = np.bincount(
                level.at[1:][train_mask] + 1, minlength=len(level.keys) + 1
            )[1:]
            order = _shard_order(level)
            keys, counts = level.keys[order], counts[order]
            shard_ids = ((keys >> 32) * np.uint64(n_shards) >> 32).astype(np.int64)
            starts = np.flatnonzero(run_start_mask(shard_ids))
            yield pa.record_batch(
                {
                    "block": pa.repeat(block["block"][0], len(starts)),
                    "shard": shard_ids[starts],
                    "keys": [
                        _encode_byte_planes(part, "<u8")
                        for part in np.split(keys, starts[1:])
                    ],
                    "counts": [
                        _encode_byte_planes(part, "<u4")
                        for part in np.split(counts, starts[1:])
                    ],
                }
            )

    def sum_counts(shard: pa.Table) -> pa.Table:
        ngram_idx = (
            pa.array(_decode_byte_planes(shard["keys"], "<u8"))
            .dictionary_encode()
            .indices.to_numpy()
        )
        totals = np.bincount(ngram_idx, _decode_byte_planes(shard["counts"], "<u4"))
        ends = np.cumsum(pc.binary_length(shard["keys"]).to_numpy() // 8)
        return pa.table(
            {
                "block": shard["block"],
                "shard": shard["shard"],
                "counts": [
                    _encode_byte_planes(part, "<i8")
                    for part in np.split(totals[ngram_idx], ends[:-1])
                ],
                "distinct": np.count_nonzero(totals) * (np.arange(len(shard)) == 0),
            }
        )

    partial_counts = blocks.mapInArrow(
        emit_partial_counts, "block long, shard long, keys binary, counts binary"
    )
    global_counts = partial_counts.groupBy("shard").applyInArrow(
        sum_counts, "block long, shard long, counts binary, distinct long"
    )
    return materialize(global_counts, "ngram-counts")


def score_texts(
    docs: DataFrame,
    is_training: Column,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, and score the full text of every row.

    Texts are split on ASCII whitespace, with A to Z lower-cased and an end token appended.
    Returns ``doc_id``, ``is_training``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and two log10 probabilities: ``unigram_score`` and the model's ``score``. To
    train on one corpus and score another, pass their union.

    A null or empty text has only the end token, and a text longer than ``block_bytes`` gets its own
    block. Rows where ``is_training`` is null are scored but not trained on. Duplicate rows count
    separately, null ids are preserved, and other columns are ignored. Without training rows every
    score is 0. Empty input produces no rows.
    """
    blocks = _blocks(docs, is_training, block_bytes)
    n_tokens, train_tokens = (
        n or 0 for n in blocks.groupBy().sum("tokens", "train_tokens").first()
    )
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = n_partitions + n_tokens // TOKENS_PER_SHARD
    ngram_counts = [
        _total_counts(blocks, length, n_shards).withColumn("length", F.lit(length))
        for length in range(1, smoothing.order + 1)
    ]
    token_total = (
        train_tokens + (ngram_counts[0].select(F.sum("distinct")).first()[0] or 0) + 1
    )

    def score_block(block: pa.Table, totals: pa.Table) -> pa.Table:
        levels = _levels(block, smoothing.order)
        totals = totals.sort_by("shard")
        counts = [np.zeros(len(level.keys), np.int64) for level in levels]
        for length, level in enumerate(levels, 1):
            encoded = totals["counts"].filter(totals["length"].to_numpy() == length)
            counts[length - 1][_shard_order(level)] = _decode_byte_planes(
                encoded, "<i8"
            )
        automaton = BackoffAutomaton(levels, counts, token_total, smoothing)
        stream = levels[0].at
        lengths = _get_block_array(block, "lengths")
        starts = lengths_to_offsets(lengths)[:-1]
        return pa.table(
            {
                "doc_id": block["doc_ids"][0].values,
                "is_training": block["is_training"][0].values,
                "n_tokens": lengths,
                "n_known": np.add.reduceat(np.sign(counts[0])[stream[1:]], starts),
                "unigram_score": np.add.reduceat(
                    automaton.token_weights[stream[1:]], starts
                ),
                "score": np.add.reduceat(
                    automaton.traverse(stream, smoothing.order), starts
                ),
            }
        )

    counts_by_block = reduce(DataFrame.union, ngram_counts).groupBy("block")
    scores = (
        blocks.groupBy("block")
        .cogroup(counts_by_block)
        .applyInArrow(score_block, _SCORE_SCHEMA)
    )
    return scores.withColumn("train_tokens", F.lit(train_tokens).cast("long"))
