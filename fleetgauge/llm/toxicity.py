"""A string-kernel SVM that detects insults, including misspelled or spaced-out ones.

The sentence kernel sums a subsequence kernel over all word pairs of two sentences. The Nystroem
method (Williams and Seeger, 2001) approximates it with a few hundred landmark words. A sentence's
margin is then a sum of per-word contributions, which a worker computes only once per distinct
word. Training runs in a single task on a bounded sample; scoring needs no shuffle.
"""

from dataclasses import dataclass
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetgauge.llm.arrays import (
    lengths_to_offsets,
    distinct_pairs,
    segment_ids,
    concat_ranges,
    batch_slices,
)
from fleetgauge.llm.frames import materialize, unwrap_rows, wrap_rows
from fleetgauge.llm.string_kernel import Landmarks, SubsequenceKernel
from fleetgauge.llm.tasks import WorkerSingleton, WordCache, map_text_chunks
from fleetgauge.llm.words import split_words

# Split longer sentences so that many weak similarities do not add up to a false positive.
SENTENCE_WORDS = 24

# Sigmoid scale that maps margins of -1 and 1 to scores of 0.05 and 0.95.
MARGIN_SCALE = 3.0

_MODEL_SCHEMA = (
    "landmarks array<string>, weights array<double>, bias double, pooling array<double>"
)
_SPACE_BETWEEN_LONE_LETTERS = r" (?<=(?<!\p{L})\p{L} )(?=\p{L}(?!\p{L}))"


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    The sample has at most ``max_texts`` labelled texts and ``max_bytes`` of text, half per class.
    Up to half of the ``landmarks`` are words that the toxic labels are attributed to. Each is
    augmented with ``misspellings`` variants, which have a letter inserted and are added to a clean
    sentence. Each of the ``refits`` mines hard negatives, adding the clean words and sentences that
    the previous fit scored as most toxic.
    """

    max_texts: int = 6000
    max_bytes: int = 12 << 20
    landmarks: int = 512
    misspellings: int = 6
    refits: int = 2
    sentences_per_fit: int = 2500
    error_cost: float = 10.0
    kernel: SubsequenceKernel = SubsequenceKernel()


class _Sentences:
    """The distinct words of each sentence in a chunk, lowercased and stripped of non-letters."""

    def __init__(self, texts: pa.Array):
        words = split_words(texts)
        lowercased = pc.utf8_lower(words.vocabulary.cast(pa.large_string()))
        normalized = pc.replace_substring_regex(
            lowercased, r"\PL+", ""
        ).dictionary_encode()
        is_end = np.isin(words.data[words.ends - 1], list(b".!?"))
        is_end |= np.isin(words.data[words.ends], list(b"\r\n"))
        is_start = np.append(True, is_end)
        is_start[words.bounds] = True
        indices = np.arange(len(is_end))
        is_start = (
            indices - np.maximum.accumulate(indices * is_start[:-1])
        ) % SENTENCE_WORDS == 0

        self.vocabulary = normalized.dictionary
        self.sentence, self.word = distinct_pairs(
            np.cumsum(is_start) - 1, normalized.indices.to_numpy()[words.codes]
        )
        self.text = segment_ids(words.bounds)[is_start]
        self.text_count = len(texts)

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.sentence, word_values[self.word], len(self.text))

    def evidence(self, margins: np.ndarray) -> np.ndarray:
        """Return each text's maximum sentence toxicity and the square root of its smoothed mean."""
        toxicity = (np.clip(margins, -1, 1) + 1) ** 2 / 4
        size = self.text_count
        mean = np.bincount(self.text, toxicity, size) / (
            np.bincount(self.text, None, size) + 1
        )
        return np.column_stack(
            [_max_per_group(self.text, toxicity, size), np.sqrt(mean)]
        )


def _max_per_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    """Return the maximum value of each group, floored at 0."""
    maxima = np.zeros(num_groups)
    np.maximum.at(maxima, group_ids, values)
    return maxima


def _top_k_indices(values: np.ndarray, mask: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` largest values where ``mask`` is true."""
    candidates = np.flatnonzero(mask)
    return candidates[np.argsort(-values[candidates], kind="stable")[:k]]


@dataclass(frozen=True)
class SentenceSvm:
    """A sentence classifier whose margin is ``bias`` plus weighted word-landmark similarities."""

    landmarks: Landmarks
    weights: np.ndarray
    bias: float

    def word_margins(self, words: pa.Array) -> pa.Array:
        strings = words.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        return pa.array(self.landmarks.weighted_sums(strings, self.weights))


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence SVM with text-level pooling.

    ``pooling`` holds the weights of the max and mean toxicity features, followed by a bias.
    """

    machine: SentenceSvm
    pooling: np.ndarray


def _label_sentences(
    sample: _Sentences, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of toxic sentences and the number of toxic labels attributed to each word.

    All sentences in a clean text are clean, but so are most in a toxic text. Each toxic label is
    therefore distributed iteratively over the text's words, in proportion to their scores from the
    previous iteration. A sentence in a toxic text is toxic if it has a word with more than one
    attributed label. A mislabelled text thus yields no toxic sentences, unless it has just one.
    """
    size = len(sample.vocabulary)
    text, word = distinct_pairs(sample.text[sample.sentence], sample.word)
    weighted_counts = np.bincount(word, np.where(is_toxic[text], 1, 4), size) + 2
    text, word = text[is_toxic[text]], word[is_toxic[text]]
    scores = np.ones(size)
    for _ in range(30):
        attribution = np.bincount(
            word, scores[word] / np.bincount(text, scores[word])[text], size
        )
        scores = attribution / weighted_counts
    is_one_sentence = np.bincount(sample.text, None, len(is_toxic)) == 1
    is_top_word = (
        scores[word] == _max_per_group(text, scores[word], len(is_toxic))[text]
    )
    is_insult = (attribution > 1.05) | (
        np.bincount(word, is_one_sentence[text] & is_top_word, size) > 0
    )
    return is_toxic[sample.text] & (sample.sums(is_insult) > 0), attribution * is_insult


def _kernel_rows(
    sample: _Sentences, sentence_ids: np.ndarray, landmarks: Landmarks
) -> np.ndarray:
    """Compute the kernel matrix between the given sentences and the landmarks."""
    starts = np.searchsorted(sample.sentence, sentence_ids)
    sizes = np.searchsorted(sample.sentence, sentence_ids, "right") - starts
    rows = np.zeros((len(sentence_ids), len(landmarks.words)), np.float32)
    for batch in batch_slices(sizes, 8192):
        word_ids, inverse = np.unique(
            sample.word[concat_ranges(starts[batch], sizes[batch])], return_inverse=True
        )
        similarities = landmarks.similarities(
            sample.vocabulary.take(word_ids).to_pylist()
        )
        for row, indices in zip(
            rows[batch], np.split(inverse, lengths_to_offsets(sizes[batch])[1:])
        ):
            similarities[indices].sum(axis=0, out=row)
    return rows


def _fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, error_cost: float
) -> np.ndarray:
    """Minimize squared hinge loss with damped Newton steps. Return the weights, then the bias."""
    rows = np.column_stack([features, np.ones(len(labels))]) * labels[:, None]

    def loss(weights: np.ndarray) -> float:
        return weights @ weights + error_cost * np.sum(
            np.maximum(1 - rows @ weights, 0) ** 2
        )

    weights = np.zeros(rows.shape[1])
    for _ in range(100):
        support_vectors = rows[rows @ weights < 1]
        hessian = (
            support_vectors.T @ support_vectors + np.eye(len(weights)) / error_cost
        )
        step = np.linalg.solve(hessian, support_vectors.sum(axis=0)) - weights
        new_weights = min((weights + step / 2**k for k in range(8)), key=loss)
        if loss(new_weights) >= loss(weights) * (1 - 1e-6):
            break
        weights = new_weights
    return weights


def _fit_sentence_svm(
    landmarks: Landmarks, pos_rows: np.ndarray, neg_rows: np.ndarray, error_cost: float
) -> SentenceSvm:
    """Fit an SVM on sentence kernel rows projected into the landmarks' Nystroem feature space."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        landmarks.similarities(landmarks.words).astype(float)
    )
    nystroem_map = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )
    labels = np.repeat([1, -1], [len(pos_rows), len(neg_rows)])
    solution = _fit_linear_svm(
        np.vstack([pos_rows, neg_rows]) @ nystroem_map, labels, error_cost
    )
    return SentenceSvm(landmarks, nystroem_map @ solution[:-1], float(solution[-1]))


def _generate_misspellings(words: list[str], rng: np.random.Generator) -> list[str]:
    """Insert a random letter inside each word, skipping words shorter than four letters."""
    positions = ((word, rng.integers(1, len(word))) for word in words if len(word) >= 4)
    return [
        word[:i] + rng.choice(list(ascii_lowercase)) + word[i:] for word, i in positions
    ]


def _fit(
    texts: pa.Array, is_toxic: np.ndarray, config: TrainingConfig
) -> ToxicityModel:
    sample = _Sentences(texts)
    limit = config.sentences_per_fit
    is_positive, attribution = _label_sentences(sample, is_toxic)
    is_negative = ~is_toxic[sample.text]
    in_clean_text = np.bincount(sample.word, is_negative[sample.sentence]) > 0

    rng = np.random.default_rng(0)
    pos_ids, neg_ids = (
        _top_k_indices(rng.random(len(mask)), mask, limit)
        for mask in (is_positive, is_negative)
    )
    word_ids = _top_k_indices(attribution, attribution > 0, config.landmarks // 2)
    misspellings = _generate_misspellings(
        sample.vocabulary.take(word_ids).to_pylist() * config.misspellings, rng
    )
    for _ in range(1 + config.refits):
        landmarks = Landmarks(
            sample.vocabulary.take(word_ids).to_pylist(), config.kernel
        )
        pos_rows, neg_rows = (
            _kernel_rows(sample, ids, landmarks) for ids in (pos_ids, neg_ids)
        )
        augmented = landmarks.similarities(misspellings) + rng.choice(
            neg_rows, len(misspellings)
        )
        pos_rows = np.vstack([pos_rows, augmented])
        svm = _fit_sentence_svm(landmarks, pos_rows, neg_rows, config.error_cost)
        word_margins = svm.word_margins(sample.vocabulary).to_numpy()
        margins = sample.sums(word_margins) + svm.bias
        num_new_words = config.landmarks // 2 // max(config.refits, 1)
        word_ids = np.union1d(
            word_ids, _top_k_indices(word_margins, in_clean_text, num_new_words)
        )
        neg_ids = np.union1d(neg_ids, _top_k_indices(margins, is_negative, limit))
    pooling = _fit_linear_svm(
        sample.evidence(margins), np.where(is_toxic, 1, -1), config.error_cost
    )
    return ToxicityModel(svm, pooling)


def _collapse_spaced_words(text: Column) -> Column:
    """Remove spaces between single letters, so that "w o r d" becomes "word"."""
    return F.regexp_replace(F.make_valid_utf8(text), _SPACE_BETWEEN_LONE_LETTERS, "")


def _labelled_sample(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample distinct texts per class in ``doc_id`` hash order, up to the row and byte limits."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    hashed_labels = doc_labels.dropna().withColumn("draw", F.xxhash64("doc_id"))
    positives, negatives = (
        hashed_labels.where(F.col("toxic") == is_toxic)
        .orderBy("draw")
        .limit(config.max_texts // 2)
        for is_toxic in (True, False)
    )
    candidates = materialize(
        docs.select("doc_id", "text")
        .join(F.broadcast(positives.union(negatives)), "doc_id")
        .where(F.octet_length("text") <= config.max_bytes // 2)
        .groupBy("draw", "toxic")
        .agg(_collapse_spaced_words(F.max("text")).alias("text"))
        .groupBy("text", "toxic")
        .agg(F.min("draw").alias("draw")),
        "labelled",
    )
    remaining_bytes = dict.fromkeys((True, False), config.max_bytes // 2)
    cutoffs = {}
    sizes = candidates.select("draw", "toxic", F.octet_length("text"))
    for id_hash, is_toxic, size in sorted(sizes.collect()):
        remaining_bytes[is_toxic] -= size
        if remaining_bytes[is_toxic] < 0:
            cutoffs.setdefault(is_toxic, id_hash)
    for is_toxic, id_hash in cutoffs.items():
        candidates = candidates.where(
            (F.col("toxic") != is_toxic) | (F.col("draw") < id_hash)
        )
    return candidates


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a toxicity model on the sentences of the texts in ``labels`` (``doc_id``, ``toxic``).

    A labelled text may be one sentence or a whole document. Rows with a null id, label or text are
    ignored. An id with multiple labels is toxic if any label is, and an id with multiple texts uses
    the lexicographically greatest. With no toxic examples, the model classifies all text as clean.
    """

    def fit(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("draw")
        model = _fit(
            sample["text"].combine_chunks(), sample["toxic"].to_numpy(), config
        )
        svm = model.machine
        columns = [svm.landmarks.words], [svm.weights], [svm.bias], [model.pooling]
        return pa.Table.from_arrays(columns, schema=to_arrow_schema(model_schema))

    model_schema = StructType.fromDDL(_MODEL_SCHEMA)
    # Add a placeholder text with no letters to guarantee at least one clean example.
    placeholder = docs.sparkSession.sql(
        "SELECT '.' AS text, false AS toxic, 0L AS draw"
    )
    sample = _labelled_sample(docs, labels, config).unionByName(placeholder)
    [(words, weights, bias, pooling)] = (
        sample.groupBy().applyInArrow(fit, model_schema).collect()
    )
    svm = SentenceSvm(Landmarks(words, config.kernel), np.array(weights), bias)
    return ToxicityModel(svm, np.array(pooling))


def _toxicity_score(docs: DataFrame, model: ToxicityModel) -> Column:
    margin_cache = WorkerSingleton(
        docs.sparkSession, lambda: WordCache(model.machine.word_margins)
    )

    def score(texts: pa.Array) -> pa.Array:
        sentences = _Sentences(texts)
        word_margins = margin_cache.get()(
            sentences.vocabulary.cast(pa.large_binary())
        ).to_numpy()
        features = sentences.evidence(sentences.sums(word_margins) + model.machine.bias)
        margins = features @ model.pooling[:-1] + model.pooling[-1]
        return pa.array(1 / (1 + np.exp(-MARGIN_SCALE * margins)))

    return map_text_chunks(score, _collapse_spaced_words(F.col("text")), "double")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, pooled over all sentences. 0.5 or higher is toxic.

    Null or empty text scores as fully clean. Only ``text`` is read, so identical texts score the
    same. Duplicate rows, null ids and other columns are preserved. Empty input gives empty output.
    """
    return docs.withColumn("toxicity", _toxicity_score(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`score_toxicity` scores below ``threshold``, unchanged."""
    scored = wrap_rows(docs, score=_toxicity_score(docs, model))
    return unwrap_rows(scored.where(F.col("score") < threshold))
