"""A per-shard FM-index (Ferragina and Manzini, 2000) with vectorized phrase search."""

import numpy as np

from fleetgauge.llm.arrays import lengths_to_offsets, run_start_mask, stable_argsort


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each pass sorts only the suffixes still tied."""
    size = len(text)
    order, tied = np.arange(size), np.arange(size)
    rank = text.astype(np.int64)
    radix = max(size, int(text.max()) + 1)
    step = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] * radix + rank.take(suffixes + step, mode="clip")
        key_order = stable_argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        is_run_start = run_start_mask(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied.compress(~(is_run_start & np.append(is_run_start[1:], True)))
        step *= 2
    return order


class BitVector:
    """A packed bit vector with a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones = lengths_to_offsets(np.bitwise_count(self._words))

    def access_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and the number of set bits before it."""
        word_idx = positions >> 6
        words = self._words[word_idx]
        mask = np.uint64(1) << (positions & 63).astype(np.uint64)
        return words & mask != 0, self._ones[word_idx] + np.bitwise_count(
            words & mask - 1
        )


class WaveletTree:
    """A wavelet tree stored as one level per symbol bit, least significant bit first.

    Each level stably partitions zeros before ones, so the leaves are in symbol order. Traversing
    from a position therefore yields the number of smaller symbols plus the symbol's rank there.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & 1 << level != 0
            left_symbols = symbols.compress(~bits)
            self._levels.append((BitVector(bits), len(left_symbols)))
            symbols = np.concatenate([left_symbols, symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the sorted rank of ``symbols`` (default: the stored symbols) at ``positions``."""
        for level, (bits, n_zeros) in enumerate(self._levels):
            stored_bits, ranks = bits.access_and_rank(positions)
            is_right = stored_bits if symbols is None else symbols & 1 << level != 0
            positions = np.where(is_right, n_zeros + ranks, positions - ranks)
        return positions


class FmIndex:
    """Indexes a sequence of positive symbols. Only every ``sample_step``-th position is stored."""

    def __init__(self, symbols: np.ndarray, sample_step: int = 8):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % sample_step == 0
        self._size = len(text)
        self._greatest = int(text.max())
        self._last_column = WaveletTree(text[suffixes - 1])
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes.compress(is_sampled)

    def search(
        self, phrases: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backward-search each ``phrases[i, :lengths[i]]``; return its first row and row count."""
        rows = np.tile([[0], [self._size]], len(phrases))
        for column in reversed(range(phrases.shape[1])):
            active = np.flatnonzero((rows[0] < rows[1]) & (column < lengths))
            symbols = phrases[active, column]
            in_range = (symbols > 0) & (symbols <= self._greatest)
            rows[:, active] = (
                self._last_column.sorted_rank(rows[:, active], symbols) * in_range
            )
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by applying LF-mapping until a sampled row is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled, sample_idx = self._is_sampled.access_and_rank(rows)
            positions[pending[is_sampled]] = (
                self._samples[sample_idx[is_sampled]] + steps
            )
            pending = pending[~is_sampled]
            rows = self._last_column.sorted_rank(rows[~is_sampled])
            steps += 1
        return positions
