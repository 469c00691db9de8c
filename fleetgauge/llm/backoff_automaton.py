"""A weighted automaton for the subset of a smoothed n-gram model needed by one block of text.

Follows Allauzen, Mohri and Roark (2003): one state per history, one arc per n-gram seen in
training, and a failure arc from each state that backs off by dropping the oldest history token.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from fleetgauge.llm.arrays import dense_ranks, mix64

# End-of-text token. It also serves as the history for the first word of the next text.
END_TOKEN = 0

_ROOT, _START = 0, 1 + END_TOKEN
_LANE_TOKENS = 128


@dataclass(frozen=True)
class Smoothing:
    """Two-stage smoothing (Zhai and Lafferty, 2002) of n-grams up to ``order``.

    ``P(w | h) = share * c(h w) / c(h) + (1 - share) * P(w | h[1:])``, where
    ``share = trust * c(h) / (c(h) + prior)``. Unigrams use add-one (Laplace) smoothing.
    """

    order: int = 3
    trust: float = 0.4
    prior: float = 1.0

    def share(self, history_counts: np.ndarray) -> np.ndarray:
        return self.trust * history_counts / (history_counts + self.prior)


@dataclass(frozen=True)
class NgramLevel:
    """The distinct n-grams of one length in a token stream, sorted by history and token.

    ``history`` and ``suffix`` index the (n-1)-gram prefix and suffix in the previous level.
    ``keys`` are 64-bit hashes that are stable across blocks. ``at`` holds the index of the n-gram
    ending at each position, or -1 where it would cross a text boundary.
    """

    history: np.ndarray
    token: np.ndarray
    suffix: np.ndarray
    keys: np.ndarray
    at: np.ndarray


def build_ngram_levels(
    stream: np.ndarray, token_keys: np.ndarray, order: int
) -> Iterator[NgramLevel]:
    """Yield the n-gram levels of a token stream, which must start with :data:`END_TOKEN`."""
    vocab_size = len(token_keys)
    level = NgramLevel(
        np.zeros(vocab_size, int),
        np.arange(vocab_size),
        np.zeros(vocab_size, int),
        token_keys,
        stream,
    )
    yield level
    for length in range(2, order + 1):
        ends = 1 + np.flatnonzero(
            (level.at[:-1] >= 0) & ((stream[:-1] != END_TOKEN) | (length == 2))
        )
        ngram_ids = np.full(len(stream), -1)
        ngram_ids[ends], first_idx = dense_ranks(
            level.at[ends - 1] * vocab_size + stream[ends]
        )
        history = level.at[ends[first_idx] - 1]
        token = stream[ends[first_idx]]
        keys = mix64(level.keys[history]) + token_keys[token]
        level = NgramLevel(history, token, level.at[ends[first_idx]], keys, ngram_ids)
        yield level


class BackoffAutomaton:
    """An automaton built from the training ``counts`` of a block's n-grams, with log10 weights.

    ``token_total`` is the training token count plus the training vocabulary size plus one.
    """

    def __init__(
        self,
        levels: list[NgramLevel],
        counts: list[np.ndarray],
        token_total: int,
        smoothing: Smoothing,
    ):
        self._tokens = len(counts[0])
        probs = (counts[0] + 1) / token_total
        self.token_weights = np.log10(probs)
        arcs = []
        failure_arcs = [([_ROOT], [0.0])]
        prev_states = np.array([_ROOT])
        for length, (level, ngram_counts) in enumerate(zip(levels, counts), 1):
            if length > 1:
                history_counts = counts[length - 2][level.history]
                mle_weight = smoothing.share(history_counts)
                mle_probs = ngram_counts / np.maximum(history_counts, 1)
                probs = mle_weight * mle_probs + (1 - mle_weight) * probs[level.suffix]
            states = prev_states[level.suffix]
            if length < smoothing.order:
                failure_arcs.append(
                    (states, np.log10(1 - smoothing.share(ngram_counts)))
                )
                states = prev_states[-1] + 1 + np.arange(len(ngram_counts))
            targets = (
                np.where(level.token == END_TOKEN, _START, states)
                if length > 1
                else states
            )
            labels = prev_states[level.history] * self._tokens + level.token
            has_arc = (ngram_counts > 0) | (length == 1)
            arcs.append((labels[has_arc], np.log10(probs[has_arc]), targets[has_arc]))
            prev_states = states if len(states) else prev_states
        arcs.append(([np.iinfo(np.int64).max], [0.0], [_ROOT]))
        self._labels, self._weights, self._targets = map(np.concatenate, zip(*arcs))
        self._failure_targets, self._failure_weights = map(
            np.concatenate, zip(*failure_arcs)
        )

    def _step(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance ``states`` in place, following failure arcs as needed, and return the weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            current = states[pending]
            labels = current * self._tokens + tokens[pending]
            arc = np.searchsorted(self._labels, labels)
            found = self._labels[arc] == labels
            weights[pending] += np.where(
                found, self._weights[arc], self._failure_weights[current]
            )
            states[pending] = np.where(
                found, self._targets[arc], self._failure_targets[current]
            )
            pending = pending[~found]
        return weights

    def traverse(self, stream: np.ndarray, order: int) -> np.ndarray:
        """Return the weight of every token after the first, in a single left-to-right pass.

        A state depends only on the last few tokens, so the pass is vectorized over parallel lanes.
        Each lane overlaps the previous one enough to reach the correct state by its first token.
        """
        tokens = stream[1:]
        padded = np.pad(
            tokens, (order, -len(tokens) % _LANE_TOKENS), constant_values=END_TOKEN
        )
        lanes = sliding_window_view(padded, order + _LANE_TOKENS)[::_LANE_TOKENS]
        states = np.full(len(lanes), _ROOT)
        weights = [self._step(states, column) for column in lanes.T.copy()]
        return np.stack(weights[order:], axis=1).ravel()[: len(tokens)]
