import math
import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetgauge.llm.backoff_automaton import Smoothing
from fleetgauge.llm.lm_scoring import score_texts
from fleetgauge.llm.queries import UNIGRAM_SCORES_SQL, language_model_scores
from tests.comparison import assert_tables_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    collect_and_check,
    make_documents_df,
    run_sql,
)

START, END = "<start>", "<end>"


class ReferenceModel:
    """Recursive reference implementation of the n-gram model, backed by in-memory counts."""

    def __init__(self, texts: list[str | None], smoothing: Smoothing):
        self.smoothing = smoothing
        self.counts = Counter()
        self.totals = Counter()
        for context, token in (ngram for text in texts for ngram in self.events(text)):
            for start in range(len(context) + 1):
                self.counts[context[start:], token] += 1
                self.totals[context[start:]] += 1
        self.tokens = [token for context, token in self.counts if not context]

    def events(self, text: str | None):
        tokens = (START, *(text or "").encode().lower().split(), END)
        context_size = self.smoothing.order - 1
        return [
            (tokens[max(pos - context_size, 0) : pos], tokens[pos])
            for pos in range(1, len(tokens))
        ]

    def chance(self, context: tuple, token) -> float:
        count = self.counts[context, token]
        total = self.totals[context]
        if not context:
            return (count + 1) / (total + len(self.tokens) + 1)
        weight = self.smoothing.trust * total / (total + self.smoothing.prior)
        return weight * count / (total or 1) + (1 - weight) * self.chance(
            context[1:], token
        )

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.chance(*ngram)) for ngram in self.events(text))


def random_rows(num_rows: int) -> list[tuple[int, str]]:
    rng = random.Random(8)
    words = list("aAbcdefgé")
    weights = [30, 10, 20, 10, 5, 2, 1, 0.2, 0.05]
    texts = (
        " ".join(rng.choices(words, weights, k=rng.randint(0, 40)))
        for _ in range(num_rows)
    )
    return list(enumerate(texts))


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceModel([text for _, text in random_rows(30)], Smoothing())
    for context in [
        (),
        (START,),
        (b"a",),
        (b"a", b"b"),
        (b"new", b"a"),
        (b"a", b"new"),
    ]:
        probabilities = (
            model.chance(context, token) for token in [*model.tokens, b"unknown"]
        )
        assert sum(probabilities) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_automaton_matches_reference_model(spark, order):
    rows = random_rows(150) + EDGE_CASE_ROWS + [(3, "z" * 500), (4, "")]
    smoothing = Smoothing(order)
    model = ReferenceModel(
        [text for n, text in rows if n is not None and n % 3], smoothing
    )
    is_training = F.col("doc_id") % 3 != 0
    scored_df = score_texts(
        make_documents_df(spark, rows), is_training, smoothing, block_bytes=400
    )
    scores = sorted(
        (str(row["doc_id"]), row["score"]) for row in collect_and_check(scored_df)
    )
    expected = sorted((str(doc_id), model.score(text)) for doc_id, text in rows)
    assert scores == [(doc_id, pytest.approx(score)) for doc_id, score in expected]


def test_word_order_affects_ngram_score_but_not_unigram_score(spark):
    rows = [(n, "the cat sat on the mat") for n in range(5)] + [
        (9, "mat the on sat cat the")
    ]
    scored_df = score_texts(make_documents_df(spark, rows), F.col("doc_id") < 4)
    original, reordered = collect_and_check(
        scored_df.filter("doc_id >= 4").orderBy("doc_id")
    )
    assert original["unigram_score"] == pytest.approx(reordered["unigram_score"])
    assert original["score"] > original["unigram_score"] > reordered["score"]


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_df = score_texts(
        make_documents_df(spark, EDGE_CASE_ROWS[:2]), F.lit(False), Smoothing(4)
    )
    assert row_multiset(
        untrained_df, "n_tokens", "n_known", "train_tokens", "score"
    ) == {(1, 0, 0, 0.0): 2}
    assert not collect_and_check(score_texts(make_documents_df(spark, []), F.lit(True)))


def test_unigram_scores_match_sql(spark, corpus_dir):
    actual = language_model_scores(spark, corpus_dir).toArrow()
    held_out = [
        zlib.crc32(str(n).encode()) % 7 == 2 for n in actual["doc_id"].to_pylist()
    ]
    folds = pa.table({"doc_id": actual["doc_id"], "held_out": held_out})
    expected = run_sql(UNIGRAM_SCORES_SQL, corpus_dir, "documents", folds=folds)
    assert_tables_equal(actual.drop("score"), expected)
