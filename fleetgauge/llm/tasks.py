"""Chunking and caching helpers that limit the memory use of Python workers."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import batch_slices

CHUNK_BYTES = 4 << 20


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices with at most ``chunk_bytes`` of text. A larger text gets its own chunk."""
    return batch_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, chunk_bytes
    )


def map_text_chunks(
    compute: Callable[[pa.Array], pa.Array],
    text: Column,
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``compute`` to chunks of whole texts in an Arrow UDF, returning one value per text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(texts[rows]) for rows in text_chunks(texts, chunk_bytes)]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it when filtering on its result.
    return F.arrow_udf(process_batch, result_type).asNondeterministic()(
        text.cast("string")
    )


class WorkerSingleton:
    """An object built lazily once per Python worker and reused across the tasks of a query."""

    def __init__(self, spark: SparkSession, factory: Callable, *arguments):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self):
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


class WordCache:
    """Caches the results of ``compute`` for the first ``capacity`` distinct words seen.

    There is no eviction, because frequent words tend to appear early.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 1_500_000
    ):
        self._compute, self._capacity = compute, capacity
        self._words = pa.array([], pa.large_binary())
        self._values = compute(self._words)

    def __call__(self, distinct_words: pa.LargeBinaryArray) -> pa.Array:
        matches = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(matches >= 0)
        value_indices = np.full(len(distinct_words), -1)
        value_indices[matches[hits]] = hits
        misses = np.flatnonzero(value_indices < 0)
        value_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        values = pa.concat_arrays([self._values, self._compute(new_words)])
        if len(self._words) < self._capacity:
            self._words, self._values = (
                pa.concat_arrays([self._words, new_words]),
                values,
            )
        return values.take(value_indices)
