"""Detects and removes benchmark contamination in training documents.

Each task splits its documents into shards of a few megabytes and builds a word-level FM-index per
shard. The index is searched for the benchmark's n-grams, and the matches are merged into spans.
Documents are never shuffled, so duplicates and hot sources cause no skew.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import (
    lengths_to_offsets,
    distinct_pairs,
    segment_ids,
    concat_ranges,
    stable_argsort,
)
from fleetgauge.llm.fm_index import FmIndex
from fleetgauge.llm.frames import materialize, unwrap_rows, wrap_rows
from fleetgauge.llm.spans import replace_spans
from fleetgauge.llm.tasks import CHUNK_BYTES, WorkerSingleton, text_chunks
from fleetgauge.llm.words import NOT_ALPHANUMERIC, Words, split_words

BENCHMARK_BLOCK_BYTES = 4 << 20

_SPANS_TYPE = "array<struct<start: int, end: int, first_word: int, end_word: int>>"
_DOCUMENT_END, _FIRST_WORD_SYMBOL = 1, 2


class _BenchmarkIndex:
    """An inverted index from the distinct n-grams of a benchmark block to their items."""

    def __init__(self, items: pa.Table, ngram_size: int):
        words = split_words(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
        word_counts = np.diff(words.bounds)
        ngram_counts = np.maximum(word_counts - ngram_size + 1, word_counts > 0)
        item_idx = segment_ids(lengths_to_offsets(ngram_counts))
        starts = concat_ranges(words.bounds[:-1], ngram_counts)
        columns = np.arange(ngram_size)
        padded = np.append(words.codes, np.zeros(ngram_size)).astype(np.int32)
        codes = np.lib.stride_tricks.sliding_window_view(padded, ngram_size)[starts]
        codes[columns >= word_counts[item_idx, None]] = -1

        self.codes, ngram_idx = np.unique(codes, axis=0, return_inverse=True)
        self.lengths = (self.codes >= 0).sum(axis=1)
        self.vocabulary = words.vocabulary
        self.item_ids = items["item_id"].combine_chunks()
        ngram_idx, self.items = distinct_pairs(ngram_idx, item_idx)
        self.item_bounds = np.searchsorted(ngram_idx, np.arange(len(self.codes) + 1))

    def occurrences(self, shard: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the n-gram index, document index and word offset of every match in the shard."""
        symbols = np.insert(
            shard.codes + _FIRST_WORD_SYMBOL, shard.bounds[1:], _DOCUMENT_END
        )
        index = FmIndex(symbols)
        shard_codes = pc.index_in(self.vocabulary, value_set=shard.vocabulary)
        code_to_symbol = (
            shard_codes.fill_null(-_FIRST_WORD_SYMBOL).to_numpy() + _FIRST_WORD_SYMBOL
        )
        first_rows, counts = index.search(code_to_symbol[self.codes], self.lengths)
        positions = index.locate(concat_ranges(first_rows, counts))
        doc_idx = np.searchsorted(np.flatnonzero(symbols == _DOCUMENT_END), positions)
        return segment_ids(lengths_to_offsets(counts)), doc_idx, positions - doc_idx

    def item_ids_per_doc(
        self, ngram_idx: np.ndarray, doc_idx: np.ndarray, n_docs: int
    ) -> pa.ListArray:
        doc_idx, ngram_idx = distinct_pairs(doc_idx, ngram_idx)
        counts = np.diff(self.item_bounds)[ngram_idx]
        item_idx = self.items[concat_ranges(self.item_bounds[ngram_idx], counts)]
        doc_idx, item_idx = distinct_pairs(np.repeat(doc_idx, counts), item_idx)
        return _group_by_doc(self.item_ids.take(item_idx), doc_idx, n_docs)


def _group_by_doc(values: pa.Array, doc_idx: np.ndarray, n_docs: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.searchsorted(doc_idx, np.arange(n_docs + 1)), values
    )


def _merge_spans(
    shard: Words, doc_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Merge overlapping or adjacent word ranges within each document."""
    order = stable_argsort(starts)
    doc_idx = doc_idx[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_start = np.ones(len(doc_idx), bool)
    is_start[1:] = (starts[1:] > max_ends[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    doc_idx = doc_idx[is_start]
    starts = starts[is_start]
    ends = max_ends[np.roll(is_start, -1)]
    byte_offsets = np.stack(
        [shard.text_bounds[doc_idx], shard.starts[starts], shard.ends[ends - 1]]
    )
    doc_offsets, char_starts, char_ends = shard.code_points_before(byte_offsets)
    fields = {
        "start": char_starts - doc_offsets,
        "end": char_ends - doc_offsets,
        "first_word": starts - shard.bounds[doc_idx],
        "end_word": ends - shard.bounds[doc_idx],
    }
    spans = pa.record_batch(
        {name: values.astype(np.int32) for name, values in fields.items()}
    )
    return _group_by_doc(spans.to_struct_array(), doc_idx, len(shard.bounds) - 1)


def _search_shard(
    texts: pa.Array, prior_spans: pa.ListArray, index: _BenchmarkIndex
) -> pa.StructArray:
    """Search one shard and merge the matches with ``prior_spans`` from earlier benchmark blocks."""
    shard = split_words(texts, NOT_ALPHANUMERIC)
    ngram_idx, doc_idx, starts = index.occurrences(shard)
    prior_doc_idx = segment_ids(
        lengths_to_offsets(prior_spans.value_lengths().to_numpy())
    )
    prior_starts, prior_ends = (
        prior_spans.flatten().field(name).to_numpy() + shard.bounds[prior_doc_idx]
        for name in ("first_word", "end_word")
    )
    columns = {
        "n_words": np.diff(shard.bounds),
        "item_ids": index.item_ids_per_doc(ngram_idx, doc_idx, len(texts)),
        "spans": _merge_spans(
            shard,
            np.append(doc_idx, prior_doc_idx),
            np.append(starts, prior_starts),
            np.append(starts + index.lengths[ngram_idx], prior_ends),
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _find_matches(index: WorkerSingleton, shard_bytes: int) -> Column:
    def search(texts: pa.Array, prior_spans: pa.Array) -> pa.Array:
        shards = text_chunks(texts, shard_bytes)
        return pa.concat_arrays(
            [_search_shard(texts[s], prior_spans[s], index.get()) for s in shards]
        )

    schema = f"n_words long, item_ids array<string>, spans {_SPANS_TYPE}"
    return F.arrow_udf(search, schema).asNondeterministic()("row.text", "spans")


def _benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the distinct items, hash-partitioned into blocks of about ``block_bytes``."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    n_blocks = math.ceil(
        (items.select(F.sum(item_bytes)).first()[0] or 1) / block_bytes
    )
    for block in range(n_blocks):
        yield items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        ).toArrow()


def _search_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    shard_bytes: int,
    block_bytes: int,
) -> DataFrame:
    """Wrap ``docs`` and add ``n_words``, ``item_ids`` and ``spans``, in one pass per block."""
    matches = wrap_rows(
        docs,
        spans=F.array().cast(_SPANS_TYPE),
        item_ids=F.array().cast("array<string>"),
    )
    for block_idx, items in enumerate(_benchmark_blocks(benchmark, block_bytes)):
        if block_idx:
            matches = materialize(matches, "contamination")
        index = WorkerSingleton(docs.sparkSession, _BenchmarkIndex, items, window)
        matches = matches.withColumn("hits", _find_matches(index, shard_bytes)).select(
            "row",
            "hits.n_words",
            "hits.spans",
            F.array_union("item_ids", "hits.item_ids").alias("item_ids"),
        )
    return matches


def _contaminated_word_count() -> Column:
    zero = F.lit(0).cast("long")
    return F.aggregate(
        "spans", zero, lambda acc, span: acc + span["end_word"] - span["first_word"]
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = CHUNK_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Find matches of ``window`` consecutive words from a benchmark item (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. An
    item shorter than ``window`` is matched as a single n-gram. Adds ``n_words``, ``n_hit`` (words
    covered by a match), ``item_ids`` (distinct, sorted as strings) and ``removal_spans`` (merged
    matches, as code point and word offsets). Workers hold one benchmark block of about
    ``block_bytes`` at a time.

    Null or empty documents and items never match. An item with a null id can match but is omitted
    from ``item_ids``, and duplicate items count once. A document longer than ``shard_bytes`` is
    indexed without splitting. Duplicate documents, null ids and other columns are preserved. An
    empty benchmark produces no matches, and empty ``docs`` produces no rows.
    """
    return unwrap_rows(
        _search_benchmark(docs, benchmark, window, shard_bytes, block_bytes),
        n_words=F.col("n_words"),
        n_hit=_contaminated_word_count(),
        item_ids=F.sort_array(F.array_compact("item_ids")),
        removal_spans=F.col("spans"),
    )


def remove_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Remove the spans reported by :func:`find_contamination` from ``text``.

    A document is dropped if it has words and all of them are contaminated. Clean documents,
    including null and empty texts, are unchanged. The output is not searched again for new matches
    created by removing a span.
    """
    matches = _search_benchmark(
        docs, benchmark, window, CHUNK_BYTES, BENCHMARK_BLOCK_BYTES
    )
    retained = matches.filter(
        _contaminated_word_count() < F.greatest("n_words", F.lit(1))
    )
    clean_text = replace_spans(
        F.col("row.text"), F.col("spans"), lambda span: F.lit("")
    )
    return unwrap_rows(retained, text=clean_text)
