import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.llm.decontamination import find_contamination, remove_contamination
from fleetgauge.llm.fm_index import FmIndex
from fleetgauge.llm.queries import CONTAMINATION_REPORT_SQL, contamination_report
from tests.comparison import assert_tables_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    collect_and_check,
    make_documents_df,
    prose,
    run_sql,
    make_arrow_table,
)

WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")


def make_benchmark_df(spark, items):
    return spark.createDataFrame(
        make_arrow_table(items, item_id=pa.int64(), text=pa.string())
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 3)), st.lists(st.integers(0, 5), min_size=1, max_size=4))
def test_fm_index_locates_all_occurrences(text, pattern):
    index = FmIndex(np.array(text, int), sample_step=5)
    [start], [count] = index.search(np.array([[*pattern, 0]]), np.array([len(pattern)]))
    expected = [
        pos for pos in range(len(text)) if text[pos : pos + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(start, start + count))) == expected


def test_small_shards_and_multiple_blocks_match_brute_force(spark):
    rng = random.Random(7)

    def generate_text(max_words: int) -> str:
        words = rng.choices(["a", "B", "b", "é", "😀"], k=rng.randint(0, max_words))
        return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)

    items = [(item_id, generate_text(8)) for item_id in range(14)]
    items = [item for item in items if len(WORD_PATTERN.findall(item[1])) != 1]
    docs_df = make_documents_df(
        spark, [(doc_id, generate_text(40)) for doc_id in range(150)]
    )
    result_df = find_contamination(
        docs_df, make_benchmark_df(spark, items), 4, shard_bytes=500, block_bytes=100
    )
    for row in collect_and_check(result_df):
        word_matches, hit_positions, item_ids = (
            list(WORD_PATTERN.finditer(row["text"])),
            set(),
            set(),
        )
        doc_words = [match[0].lower() for match in word_matches]
        for item_id, item_text in items:
            item_words = WORD_PATTERN.findall(item_text.lower())
            for ngram in filter(
                None,
                (item_words[n : n + 4] for n in range(max(len(item_words) - 3, 1))),
            ):
                for pos in (
                    n
                    for n in range(len(doc_words))
                    if doc_words[n : n + len(ngram)] == ngram
                ):
                    hit_positions.update(range(pos, pos + len(ngram)))
                    item_ids.add(str(item_id))
        span_starts = [
            word_matches[n].start()
            for n in sorted(hit_positions)
            if n - 1 not in hit_positions
        ]
        span_ends = [
            word_matches[n].end()
            for n in sorted(hit_positions)
            if n + 1 not in hit_positions
        ]
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            len(doc_words),
            len(hit_positions),
            sorted(item_ids),
        )
        assert [(s["start"], s["end"]) for s in row["removal_spans"]] == list(
            zip(span_starts, span_ends)
        )


def test_removes_contaminated_spans_and_preserves_edge_case_rows(spark):
    passage = prose(50, 16).rstrip(".")
    long_text = prose(51, 30_000)
    halves = passage.split(". ")
    benchmark_df = make_benchmark_df(
        spark, [(None, passage), (1, passage), (1, passage), (2, None), (3, "...")]
    )
    rows = [
        (1, f"😀 {passage.upper()}!"),
        (2, f"{passage}."),
        (3, f"{long_text} {passage}"),
    ]
    rows += [(4, halves[0]), (5, halves[1])]
    cleaned_df = remove_contamination(
        make_documents_df(spark, rows + EDGE_CASE_ROWS), benchmark_df
    )
    expected = [(1, "😀 !"), (3, f"{long_text} "), *rows[3:], *EDGE_CASE_ROWS]
    assert row_multiset(cleaned_df, "doc_id", "text") == Counter(expected)


def test_handles_empty_benchmark_or_documents(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS[:5])
    empty_benchmark_df = make_benchmark_df(spark, [])
    assert row_multiset(find_contamination(docs_df, empty_benchmark_df), "n_hit") == {
        (0,): 5
    }
    assert not collect_and_check(
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        )
    )


def test_contamination_report_matches_sql(spark, corpus_dir):
    expected = run_sql(CONTAMINATION_REPORT_SQL, corpus_dir, "documents", "benchmark")
    assert any(expected["contaminated"].to_pylist())
    assert_tables_equal(contamination_report(spark, corpus_dir).toArrow(), expected)
