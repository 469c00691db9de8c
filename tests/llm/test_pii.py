"""All addresses and numbers in these tests are synthetic or published examples."""

import hashlib
import random
import re
from collections import Counter

from fleetgauge.llm.pii import find_pii, redact_pii
from fleetgauge.llm.queries import pii_report, read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    collect_and_check,
    make_documents_df,
    uses_python_workers,
)

CARD_NUMBER = "4111 1111 1111 1111"


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _passes_luhn(value: str) -> bool:
    weighted_digits = (
        digit * (1 + index % 2)
        for index, digit in enumerate(reversed(_extract_digits(value)))
    )
    return (
        13 <= len(_extract_digits(value)) <= 19
        and sum(sum(divmod(n, 10)) for n in weighted_digits) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
}
ADJACENT_CARD_RULES = {
    "card_among_digits": (
        r"(?<=[0-9] )[0-9]{16}\b|\b[0-9]{16}(?= [0-9])",
        _passes_luhn,
    ),
}


def format_spans(spans: list[tuple]) -> str:
    return ",".join(":".join(map(str, span)) for span in spans)


def find_reference_spans(
    text: str | None, rules: dict = REFERENCE_RULES
) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match.group())
    ]


def mask_texts(spark, *texts: str) -> list[str]:
    rows = collect_and_check(redact_pii(make_documents_df(spark, enumerate(texts))))
    return [row["text"] for row in sorted(rows, key=lambda row: row["doc_id"])]


def test_common_pii_types_match_reference_regexes(spark):
    fragments = [
        "a@b.c",
        "_d@e.f",
        "@",
        ".",
        "1",
        "255",
        "256",
        "007",
        "1.2.3.4",
        CARD_NUMBER,
        " ",
        "-",
        "+",
    ]
    fragments += ["+49 30 1234567", "(", "é", "😀", "\n", "x", "4222222222222"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]
    for row in collect_and_check(find_pii(make_documents_df(spark, enumerate(texts)))):
        spans = [
            (span["kind"], span["start"], span["end"]) for span in row["pii_spans"]
        ]
        assert [
            span for span in spans if span[0] in REFERENCE_RULES
        ] == find_reference_spans(row["text"])


def test_redaction_uses_checksums_and_context(spark):
    cases = {
        f"pay {CARD_NUMBER} now": "pay [CARD] now",
        "pay 4111 1111 1111 1112 now": None,
        f"pay {CARD_NUMBER} 12/29": "pay [CARD_AMONG_DIGITS] 12/29",
        "try (202) 555-0100": "try [LOCAL_PHONE]",
        "to DE89 3704 0044 0532 0130 00 EUR": "to [IBAN] EUR",
        "to GB82WEST12345698765432.": "to [IBAN].",
        "to GB83WEST12345698765432.": None,
        "SSN: 078-05-1120": "SSN: [SSN]",
        "part 078-05-1120": None,
        "SSN: 000-05-1120": None,
        "011000015 is the routing number": "[ROUTING] is the routing number",
        "011000016 is the routing number": None,
        "011000015 is the routing number of the order": None,
    }
    assert mask_texts(spark, *cases) == [
        expected or text for text, expected in cases.items()
    ]


def test_context_words_adjust_score(spark):
    texts = [
        "server 10.0.0.1",
        "see 10.0.0.1",
        "version 10.0.0.1",
        f"server{' x' * 30} 10.0.0.1",
    ]
    rows = collect_and_check(
        find_pii(make_documents_df(spark, enumerate(texts))).orderBy("doc_id")
    )
    assert [row["pii_spans"][0]["score"] for row in rows] == [1.0, 0.75, 0.55, 0.75]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = "\ufeff😀 a@1.2.3.4\ufeffé +1 (202) 555-0100", "a@b.c 1.1.1.1"
    assert mask_texts(spark, *texts) == [
        "\ufeff😀 [EMAIL]\ufeffé [PHONE]",
        "[EMAIL] [IP]",
    ]


def test_handles_long_runs_and_many_matches(spark):
    runs = "1" * 200_000, "1-" * 100_000, "a" * 200_000 + " @"
    texts = *runs, "a@b" + ".c" * 100_000, "é a@b.c " * 20_000
    assert mask_texts(spark, *texts) == [*runs, "[EMAIL]", "é [EMAIL] " * 20_000]


def test_edge_case_rows_are_unchanged(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    assert row_multiset(redact_pii(docs_df), "doc_id", "text") == Counter(
        EDGE_CASE_ROWS
    )
    assert all(row["pii_spans"] == [] for row in collect_and_check(find_pii(docs_df)))
    assert redact_pii(docs_df).columns == docs_df.columns
    assert not collect_and_check(redact_pii(make_documents_df(spark, [])))


def test_report_matches_reference_regexes_without_python_workers(spark, corpus_dir):
    report_df = pii_report(spark, corpus_dir)
    assert not uses_python_workers(report_df)
    # Exclude the document that is one very long word: the reference regexes take quadratic time on it.
    docs_df = read_table(spark, corpus_dir, "documents").filter(
        "(text LIKE 'xxxx%') IS NOT TRUE"
    )
    for row in collect_and_check(report_df.join(docs_df, "doc_id")):
        spans = find_reference_spans(row["text"])
        assert row["spans"] == format_spans(
            spans + find_reference_spans(row["text"], ADJACENT_CARD_RULES)
        )
        assert (
            row["base_sha256"]
            == hashlib.sha256(format_spans(spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_RULES
        )
