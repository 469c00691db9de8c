"""The gap-weighted subsequence kernel (Lodhi et al., 2002) between words and landmark words."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from fleetgauge.llm.arrays import (
    lengths_to_offsets,
    mix64,
    segment_ids,
    concat_ranges,
    run_start_mask,
    batch_slices,
)

_LETTERS_PER_STEP = 8192
_KEY_BITS, _GAP_BITS = 44, 4


@dataclass(frozen=True)
class SubsequenceKernel:
    """Word similarity based on shared subsequences of ``length`` characters.

    Start- and end-of-word markers count as characters. A subsequence may skip up to ``max_gaps``
    characters, each multiplying its weight by ``decay``. The kernel is the cosine similarity of the
    weight vectors, raised to ``power`` to down-weight words that only share a syllable.
    """

    length: int = 3
    decay: float = 0.9
    max_gaps: int = 2
    power: int = 2

    def subsequences(
        self, words: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's sparse unit vector as (word index, subsequence hash, weight)."""
        padded = [f"^{word}$" for word in words]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        word_ids = segment_ids(
            lengths_to_offsets(np.fromiter(map(len, padded), np.int64))
        )
        packed = []
        for offsets in combinations(
            range(1, self.length + self.max_gaps), self.length - 1
        ):
            starts = np.flatnonzero(word_ids[: -offsets[-1]] == word_ids[offsets[-1] :])
            key = code_points[starts]
            for offset in offsets:
                key = key * np.uint64(0x110001) + code_points[starts + offset]
            key = word_ids[starts] << _KEY_BITS | (mix64(key) >> 64 - _KEY_BITS).astype(
                np.int64
            )
            packed.append(key << _GAP_BITS | offsets[-1] + 1 - self.length)
        packed = np.sort(np.concatenate(packed))
        is_first = run_start_mask(packed >> _GAP_BITS)
        decays = self.decay ** np.arange(1 << _GAP_BITS)
        weights = np.bincount(
            np.cumsum(is_first) - 1, decays[packed & (1 << _GAP_BITS) - 1]
        )
        word, key = np.divmod(packed[is_first] >> _GAP_BITS, 1 << _KEY_BITS)
        return word, key, weights / np.sqrt(np.bincount(word, weights**2))[word]


class Landmarks:
    """An inverted index of a few hundred landmark words, keyed by subsequence."""

    def __init__(self, words: Sequence[str], kernel: SubsequenceKernel):
        self.words, self.kernel = list(words), kernel
        landmark_ids, keys, weights = kernel.subsequences(self.words)
        order = np.argsort(keys)
        run_starts = np.flatnonzero(run_start_mask(keys[order]))
        self._keys = np.append(keys[order][run_starts], 1 << _KEY_BITS)
        self._bounds = np.append(run_starts, len(keys))
        self._landmark = landmark_ids[order]
        self._weights = weights[order]

    def _rows(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        num_landmarks = len(self.words)
        for batch in batch_slices(
            np.fromiter(map(len, words), np.int64) + 2, _LETTERS_PER_STEP
        ):
            word_ids, keys, weights = self.kernel.subsequences(words[batch])
            key_indices = np.searchsorted(self._keys, keys)
            matched = np.flatnonzero(self._keys[key_indices] == keys)
            starts = self._bounds[key_indices[matched]]
            counts = self._bounds[key_indices[matched] + 1] - starts
            postings = concat_ranges(starts, counts)
            num_words = batch.stop - batch.start
            cosines = np.bincount(
                np.repeat(word_ids[matched] * num_landmarks, counts)
                + self._landmark[postings],
                np.repeat(weights[matched], counts) * self._weights[postings],
                num_words * num_landmarks,
            ).astype(np.float32)
            kernel_values = cosines.copy()
            for _ in range(1, self.kernel.power):
                kernel_values *= cosines
            yield kernel_values.reshape(num_words, num_landmarks)

    def similarities(self, words: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix between ``words`` and the landmarks."""
        return np.concatenate(
            [np.zeros((0, len(self.words)), np.float32), *self._rows(words)]
        )

    def weighted_sums(self, words: Sequence[str], weights: np.ndarray) -> np.ndarray:
        """Compute ``similarities(words) @ weights`` without materializing the full matrix."""
        return np.concatenate(
            [np.zeros(0), *(rows @ weights for rows in self._rows(words))]
        )
