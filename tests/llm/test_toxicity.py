"""The insults in these tests are synthetic and do not target anyone."""

import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from fleetgauge.llm.queries import toxicity_scores
from fleetgauge.llm.string_kernel import Landmarks, SubsequenceKernel
from fleetgauge.llm.toxicity import (
    TrainingConfig,
    _labelled_sample,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    collect_and_check,
    make_documents_df,
    prose,
)

INSULTS = ("idiot", "stupid", "worthless", "pathetic")
LABELS_SCHEMA = "doc_id long, toxic int"
SMALL_TRAINING_CONFIG = TrainingConfig(landmarks=64, sentences_per_fit=500)


def insert_insult(text: str, insult: str, seed: int = 0) -> str:
    words = text.split(" ")
    words.insert(random.Random(seed).randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, insert_insult(prose(n, 40), INSULTS[n % 4], n)) for n in range(40)]
    rows += [(n, prose(n, 40)) for n in range(40, 160)] + EDGE_CASE_ROWS[:5]
    labels = [(n, int(n < 40)) for n in range(160)]
    labels += [(1001, 1), (1002, 0), (None, 1), (41, None), (1, 1), (999_999, 1)]
    return fit_toxicity(
        make_documents_df(spark, rows),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        SMALL_TRAINING_CONFIG,
    )


def test_kernel_matches_reference_implementation():
    kernel = SubsequenceKernel()

    def extract_features(word: str) -> Counter:
        weights, padded_word = Counter(), f"^{word}$"
        for indices in combinations(range(len(padded_word)), kernel.length):
            if (
                gaps := indices[-1] - indices[0] + 1 - kernel.length
            ) <= kernel.max_gaps:
                weights["".join(padded_word[index] for index in indices)] += (
                    kernel.decay**gaps
                )
        return weights

    def dot_product(a: str, b: str) -> float:
        return sum(
            weight * extract_features(b)[key]
            for key, weight in extract_features(a).items()
        )

    words = ["idiot", "idxiot", "banana", "aaaaaaa", "a", "", "größe", "😀😀"]
    expected = [
        [
            (dot_product(a, b) / ((dot_product(a, a) * dot_product(b, b)) ** 0.5 or 1))
            ** 2
            for b in words
        ]
        for a in words
    ]
    np.testing.assert_allclose(
        Landmarks(words, kernel).similarities(words), expected, atol=1e-6
    )


def test_flags_obfuscated_insults_but_not_clean_text(spark, model):
    variants = [
        "idiot",
        "IDIOT!",
        "i d i o t",
        "i-d-i-o-t",
        "stu_pid",
        "stuupid",
        "worthxless",
    ]
    rows = [
        (n, insert_insult(prose(500 + n, 30), variant))
        for n, variant in enumerate(variants)
    ]
    rows += [(100 + n, prose(600 + n, 60)) for n in range(50)]
    scored_rows = collect_and_check(
        score_toxicity(make_documents_df(spark, rows), model)
    )
    assert {row["doc_id"] for row in scored_rows if row["toxicity"] >= 0.5} == set(
        range(len(variants))
    )


def test_detects_toxicity_at_end_of_long_document(spark, model):
    toxic_suffix = " ".join(
        insert_insult(prose(n, 8), "pathetic idiot") for n in range(300)
    )
    docs_df = make_documents_df(
        spark, [(1, prose(7, 20_000)), (2, f"{prose(7, 20_000)} {toxic_suffix}")]
    )
    assert row_multiset(drop_toxic(docs_df, model), "doc_id") == {(1,): 1}


def test_edge_case_rows_are_unchanged(spark, model):
    assert row_multiset(
        drop_toxic(make_documents_df(spark, EDGE_CASE_ROWS), model), "doc_id", "text"
    ) == Counter(EDGE_CASE_ROWS)
    assert not collect_and_check(score_toxicity(make_documents_df(spark, []), model))


def test_fits_with_one_labelled_sentence_per_class(spark):
    docs_df = make_documents_df(
        spark, [(1, "You idiot."), (2, "You are kind."), (3, "What an idiot he is.")]
    )
    fitted_model = fit_toxicity(
        docs_df,
        spark.createDataFrame([(1, 1), (2, 0)], LABELS_SCHEMA),
        SMALL_TRAINING_CONFIG,
    )
    assert row_multiset(drop_toxic(docs_df, fitted_model), "doc_id") == {(2,): 1}


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_keeps_all_documents_when_trained_without_toxic_examples(spark, labels):
    docs_df = make_documents_df(spark, [(1, "Some words."), (2, "idiot")])
    fitted_model = fit_toxicity(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), SMALL_TRAINING_CONFIG
    )
    assert drop_toxic(docs_df, fitted_model).count() == 2


def test_training_sample_respects_row_and_byte_limits(spark):
    docs_df = make_documents_df(
        spark, [(n, prose(n, 20)) for n in range(200)] + [(200, "long " * 9000)]
    )
    labels_df = spark.createDataFrame([(n, n % 2) for n in range(201)], LABELS_SCHEMA)
    assert (
        _labelled_sample(docs_df, labels_df, TrainingConfig(max_texts=10)).count() == 10
    )
    sample = _labelled_sample(
        docs_df, labels_df, TrainingConfig(max_bytes=3000)
    ).toArrow()
    assert 2400 < sum(map(len, sample["text"].to_pylist())) <= 3000


def test_held_out_accuracy(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = toxicity_scores(spark, data_dir).toArrow().to_pandas()
    assert scores["score"].between(0, 1).all()
    held_out = scores[scores["held_out"]].merge(
        pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    )
    assert held_out.loc[held_out["toxic"] == 1, "predicted"].mean() > 0.85
    assert held_out.loc[held_out["toxic"] == 0, "predicted"].mean() < 0.02
