"""Shingle sets, MinHash signatures and exact intersection sizes for a chunk of texts."""

import numpy as np
import pyarrow as pa
import xxhash

from fleetgauge.llm.arrays import (
    lengths_to_offsets,
    mix64,
    segment_ids,
    run_start_mask,
    sorted_distinct,
)
from fleetgauge.llm.words import split_words

SIGNATURE_SIZE = 128

_MULTIPLIERS = (
    mix64(np.arange(1, SIGNATURE_SIZE + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_SHINGLES_PER_STEP = 2048


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``shingle_size``-word shingles.

    Words are split on ASCII whitespace and A-Z is lowercased. A text with fewer than
    ``shingle_size`` words yields a single shingle, and a text with no words yields none.
    """
    words = split_words(texts)
    hashes = words.vocabulary_hashes()[words.codes]
    remaining = words.bounds[1:][segment_ids(words.bounds)] - np.arange(len(hashes))
    shingles = hashes.copy()
    for offset in range(1, shingle_size):
        extended = mix64(shingles[:-offset]) + hashes[offset:]
        np.copyto(shingles[:-offset], extended, where=remaining[:-offset] > offset)
    return [
        sorted_distinct(
            shingles[start : max(end - shingle_size + 1, min(start + 1, end))]
        )
        for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())
    ]


def fingerprint(shingles: np.ndarray) -> bytes:
    """Return a 128-bit hash of a shingle set."""
    return xxhash.xxh3_128_digest(shingles.tobytes())


def signature(shingles: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature of a shingle set.

    Two signatures match at each position with probability equal to the sets' Jaccard similarity.
    """
    min_hashes = np.full(SIGNATURE_SIZE, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(shingles), _SHINGLES_PER_STEP):
        batch = shingles[start : start + _SHINGLES_PER_STEP].astype(np.uint32)
        np.minimum(
            min_hashes,
            np.multiply.outer(_MULTIPLIERS, batch).min(axis=1),
            out=min_hashes,
        )
    return min_hashes.view(np.int32)


def intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return pairwise intersection sizes between the sets indexed by ``left`` and ``right``.

    Only entries that compare two different set indices are valid.
    """
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    is_first = run_start_mask(elements[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_ids = segment_ids(lengths_to_offsets(list(map(len, sets))))[order[is_shared]]
    column_ids = np.cumsum(is_first[is_shared]) - 1
    sizes = np.zeros((len(left), len(right)))
    num_columns = is_first[is_shared].sum()
    for start in range(0, num_columns, _SHINGLES_PER_STEP):
        batch = slice(*np.searchsorted(column_ids, [start, start + _SHINGLES_PER_STEP]))
        membership = np.zeros(
            (len(sets), min(num_columns - start, _SHINGLES_PER_STEP)), np.float32
        )
        membership[set_ids[batch], column_ids[batch] - start] = 1
        sizes += membership[left] @ membership[right].T
    return sizes
