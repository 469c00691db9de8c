"""Tests for the corpus pipeline. The toxic text and the email address are synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fleetgauge.llm.frames import materialize
from fleetgauge.llm.tokens import read_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    collect_and_check,
    make_documents_df,
    prose,
    make_arrow_table,
    write_folder,
)

PASSAGE = prose(900, 12).rstrip(".")
TOXIC = [(n, f"You idiot. {prose(100 + n, 16)} What a moron.") for n in range(10)]
CLEAN = [(n, f"You see. {prose(100 + n, 60)} What a day.") for n in range(10, 40)]


def write_corpus(path, documents, labels, benchmark_items) -> str:
    return write_folder(
        path,
        documents=make_arrow_table(documents, doc_id=pa.int64(), text=pa.string()),
        labels=make_arrow_table(labels, doc_id=pa.int64(), toxic=pa.int32()),
        benchmark=make_arrow_table(
            benchmark_items, item_id=pa.int64(), text=pa.string()
        ),
    )


@pytest.fixture
def folder(tmp_path) -> str:
    labels = [(n, int(n < 10)) for n in range(40)]
    return write_corpus(tmp_path, TOXIC + CLEAN, labels, [(1, PASSAGE)])


def test_each_stage_changes_only_targeted_documents(spark, folder):
    toxic = (50, "Such a moron. An idiot.")
    near_duplicate = (51, f"{CLEAN[0][1]} Truly.")
    contaminated = (52, f"Before {PASSAGE} after.")
    pii = (53, "Write to kim@example.org today.")
    rows = [*CLEAN, *EDGE_CASE_ROWS, toxic, near_duplicate, contaminated, pii]
    expected_changes = [
        ([toxic], []),
        ([near_duplicate, (1006, prose(4, 30))], []),
        ([contaminated], [(52, "Before  after.")]),
        ([pii], [(53, "Write to [EMAIL] today.")]),
    ]
    docs_df = make_documents_df(spark, rows).withColumn("n_chars", F.length("text"))
    expected = Counter(rows)
    for (name, stage), (removed, added) in zip(
        corpus_pipeline.STAGES, expected_changes
    ):
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, folder), name)
        expected = expected - Counter(removed) + Counter(added)
        assert docs_df.dtypes == input_df.dtypes
        assert row_multiset(docs_df, "doc_id", "text") == expected
        assert docs_df.filter("NOT n_chars <=> length(text)").isEmpty()

    chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)
    assert row_multiset(chunks_df.filter("start = 0"), "doc_id") == row_multiset(
        docs_df, "doc_id"
    )
    [chunk] = collect_and_check(chunks_df.filter("doc_id = 53"))
    token_ids = np.frombuffer(chunk["token_ids"], "<u4").tolist()
    assert (
        Tokenizer.from_str(read_tokenizer()).decode(token_ids[:-1])
        == "Write to [EMAIL] today."
    )


def test_empty_input_produces_no_chunks(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], [])).isEmpty()
