from collections import Counter

import pytest

from fleetgauge.llm.quality import LineRules, clean_lines, with_text_statistics
from fleetgauge.llm.queries import TEXT_STATISTICS_SQL, quality_verdicts, read_table
from tests.comparison import assert_tables_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    collect_and_check,
    make_documents_df,
    run_sql,
)

SENTENCE = "The river rose by two metres overnight."

LINE_CASES = {
    SENTENCE: None,
    'She asked, "Is it over?"': None,
    "天气很好。": None,
    "It costs $5 & is 20% off, which is a fair price for a used bicycle of that age.": None,
    f"{SENTENCE * 6} Our privacy policy changed after that.": None,
    "   ": None,
    "Home | News | Sport | Weather.": "navigation",
    "Shop > Garden > Tools": "navigation",
    "  Read More ": "navigation",
    "This site uses cookies.": "boilerplate",
    "© 2024 Example. All rights reserved.": "boilerplate",
    "a heading without a full stop": "punctuation",
    "Version 2.5 of the tool": "punctuation",
    "BUY!! NOW!! CHEAP!! PILLS!!": "punctuation",
    "win$$$ cash### now***.": "punctuation",
}


def test_reports_removal_reason_for_each_line(spark):
    cleaned_rows = collect_and_check(
        clean_lines(make_documents_df(spark, enumerate(LINE_CASES)))
    )
    removal_reasons = {
        row["text"]: next(
            (reason for reason, count in row["removed_lines"].items() if count), None
        )
        for row in cleaned_rows
    }
    assert removal_reasons == LINE_CASES


@pytest.mark.parametrize(("excess", "kept"), [(0, True), (1, False)])
def test_document_is_kept_when_at_most_half_is_removed(spark, excess, kept):
    invalid_line = "x" * (len(SENTENCE) + excess)
    [row] = collect_and_check(
        clean_lines(make_documents_df(spark, [(1, f"{invalid_line}\n{SENTENCE}")]))
    )
    assert (row["clean_text"], row["kept"]) == (SENTENCE, kept)


def test_line_rules_are_configurable(spark):
    rules = LineRules(
        boilerplate_phrases=("river",), min_sentence_share=0, max_lost_share=0.9
    )
    [row] = collect_and_check(
        clean_lines(make_documents_df(spark, [(1, f"a title\n\n{SENTENCE}")]), rules)
    )
    assert (row["clean_text"], row["kept"]) == ("a title\n", True)


def test_handles_edge_case_rows(spark):
    cleaned_df = clean_lines(
        with_text_statistics(make_documents_df(spark, EDGE_CASE_ROWS))
    )
    expected = Counter((*row, (row[1] or "").endswith(".")) for row in EDGE_CASE_ROWS)
    assert row_multiset(cleaned_df, "doc_id", "text", "kept") == expected
    assert not collect_and_check(
        clean_lines(with_text_statistics(make_documents_df(spark, [])))
    )


def test_statistics_match_sql(spark, corpus_dir):
    expected = run_sql(TEXT_STATISTICS_SQL, corpus_dir, "documents")
    actual = quality_verdicts(spark, corpus_dir).toArrow()
    assert_tables_equal(actual.select(expected.column_names), expected)
    for row in actual.to_pylist():
        should_fail = row["n_words"] < 50 or 2 * row["n_repeat_words"] > row["n_words"]
        assert row["base_failed"] == should_fail and not (should_fail and row["kept"])


def test_verdicts_agree_with_labels(spark, sample_dir):
    verdicts_df = quality_verdicts(spark, sample_dir).filter("NOT base_failed")
    counts = row_multiset(
        verdicts_df.join(read_table(spark, sample_dir, "labels"), "doc_id"),
        "quality",
        "kept",
    )
    assert counts[1, True] > 20 * counts[1, False]
    assert counts[0, False] > 2 * counts[0, True]
