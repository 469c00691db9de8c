"""Splits a chunk of texts into dictionary-encoded words without a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fleetgauge.llm.arrays import lengths_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_ASCII_LOWER = bytes(range(256)).lower()


@dataclass(frozen=True)
class Words:
    """The words of a chunk, in order. Text ``i`` contains words ``bounds[i]:bounds[i + 1]``.

    ``codes`` are indices into ``vocabulary``. ``data`` holds the UTF-8 texts, each followed by a
    space. ``text_bounds``, ``starts`` and ``ends`` are the byte offsets of texts and words in it.
    """

    vocabulary: pa.LargeBinaryArray
    codes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across chunks."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def code_points_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)


def flatten_strings(strings: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the strings' concatenated bytes and offsets. Nulls are treated as empty strings."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    if not len(strings):
        return b"", np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def unflatten_strings(
    data: bytes | np.ndarray, bounds: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a binary array from bytes and offsets. The inverse of :func:`flatten_strings`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = True
) -> Words:
    """Split texts on runs of ASCII ``separators``, which must include the space character.

    ``lower`` lowercases A-Z only.
    """
    empty, space = pa.array([b"", b" "], pa.large_binary())
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    data, text_bounds = flatten_strings(
        pc.binary_join_element_wise(texts, empty, space)
    )
    in_word = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    word_bytes = data.translate(_ASCII_LOWER if lower else None, separators)
    words = unflatten_strings(
        word_bytes, lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return Words(
        vocabulary=words.dictionary,
        codes=words.indices.to_numpy().astype(np.int64),
        bounds=np.searchsorted(starts, text_bounds),
        data=np.frombuffer(data, np.uint8),
        text_bounds=text_bounds,
        starts=starts,
        ends=ends,
    )
