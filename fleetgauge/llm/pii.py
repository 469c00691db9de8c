"""Detect and redact PII using only built-in Spark functions, without a shuffle.

A regular expression finds candidate spans, a validator (a checksum where available) confirms them,
and nearby context words raise or lower each span's confidence score.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.frames import unwrap_rows, wrap_rows
from fleetgauge.llm.spans import matches, replace_spans

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.2

# Context words suggesting that a nearby number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)

# Context words that often appear near payment card numbers and phone numbers.
CARD_WORDS = (
    "amex",
    "card",
    "carte",
    "credit",
    "debit",
    "karte",
    "mastercard",
    "tarjeta",
    "visa",
)
PHONE_WORDS = (
    "call",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "téléphone",
)

_SIXTEEN_DIGITS = r"\b[3-6][0-9]{3}(?:[ -]?[0-9]{4}){3}\b"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type. Every ``pattern`` match must contain a digit or ``@``."""

    kind: str
    pattern: str
    score: float
    supporting_words: tuple[str, ...]
    is_valid: Callable[[Column], Column] = lambda value: F.lit(True)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _digit_sum(digits: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    terms = F.transform(
        F.split(digits, ""), lambda digit, i: term_fn(F.ascii(digit) - 48, i)
    )
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)


def is_card_number(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and passes the Luhn check."""

    def luhn(digit: Column, i: Column) -> Column:
        return (
            F.when(i % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    digits = _digits(value)
    return F.length(digits).between(13, 19) & (
        _digit_sum(F.reverse(digits), luhn) % 10 == 0
    )


def is_iban(value: Column) -> Column:
    """Check the IBAN length (15 to 34 characters) and mod-97 checksum.

    With the first four characters moved to the end and letters mapped to numbers (A = 10), the
    remainder must be 1.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        code = F.ascii(character)
        shifted = F.when(code < 65, remainder * 10 + code - 48)
        return shifted.otherwise(remainder * 100 + code - 55) % 97

    compact = F.replace(value, F.lit(" "), F.lit(""))
    rotated = F.concat(F.substring(compact, 5, 30), F.substring(compact, 1, 4))
    remainder = F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder)
    return F.length(compact).between(15, 34) & (remainder == 1)


def is_routing_number(value: Column) -> Column:
    """Check the ABA checksum: the nine digits, weighted 3, 7, 1, must sum to a multiple of 10."""
    return _digit_sum(value, lambda digit, i: digit * F.lit([3, 7, 1])[i % 3]) % 10 == 0


def is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def is_phone_number(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


def is_social_security_number(value: Column) -> Column:
    """Reject SSNs with an area, group or serial number that is never issued."""
    return ~value.rlike("^(000|666|9)|-00-|0000$")


# The possessive quantifiers and start-of-match guards do not change what matches. They prevent
# stack overflows and quadratic backtracking on long runs of digits or letters.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("contact", "e-mail", "email", "mail", "write"),
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        0.75,
        ("address", "client", "host", "ip", "server"),
        is_ip_address,
    ),
    Recognizer("card", r"[0-9](?:[ -]?[0-9])++", 0.8, CARD_WORDS, is_card_number),
    Recognizer("phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.75, PHONE_WORDS, is_phone_number),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{0,2}[0-9])?)\b",
        0.85,
        ("account", "bank", "compte", "cuenta", "iban", "konto"),
        is_iban,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.4,
        ("social security", "ssn", "taxpayer"),
        is_social_security_number,
    ),
    Recognizer(
        "routing",
        r"\b[0-9]{9}\b",
        0.3,
        ("aba", "routing", "transit"),
        is_routing_number,
    ),
    # Fallback: the card pattern consumes adjacent digits, such as an expiry month, and the match
    # then fails validation.
    Recognizer(
        "card_among_digits",
        rf"(?<=[0-9] ){_SIXTEEN_DIGITS}|{_SIXTEEN_DIGITS}(?= [0-9])",
        0.6,
        CARD_WORDS,
        is_card_number,
    ),
    Recognizer(
        "local_phone",
        r"(?<!\+1 )\([2-9][0-9]{2}\) [0-9]{3}-[0-9]{4}\b",
        0.6,
        PHONE_WORDS,
    ),
)


def _has_context_word(span: Column, words: Sequence[str]) -> Column:
    context = F.lower(F.concat_ws(" ", span["before"], span["after"]))
    return context.rlike(
        rf"(?<!\p{{L}})(?:{'|'.join(words) or '(?!)'})(?!\p{{L}})"
    ).cast("int")


def _scored_spans(text: Column, recognizer: Recognizer) -> Column:
    def score_span(span: Column) -> Column:
        bonus = CONTEXT_BONUS * _has_context_word(span, recognizer.supporting_words)
        penalty = NEGATIVE_CONTEXT_PENALTY * _has_context_word(
            span, NEGATIVE_CONTEXT_WORDS
        )
        return F.struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            F.lit(recognizer.kind).alias("kind"),
            F.round(F.least(recognizer.score + bonus - penalty, F.lit(1.0)), 4).alias(
                "score"
            ),
        )

    candidates = matches(text, recognizer.pattern, CONTEXT_CHARS)
    return F.transform(
        F.filter(candidates, lambda span: recognizer.is_valid(span["value"])),
        score_span,
    )


def _detect_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    spans = F.concat(*(_scored_spans(text, recognizer) for recognizer in recognizers))
    accepted_spans = F.filter(spans, lambda span: span["score"] >= min_score)
    return F.when(text.rlike("[0-9@]"), accepted_spans).otherwise(F.array())


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``pii_spans``, an array of (start, end, kind, score) scoring at least ``min_score``.

    Spans are ordered by recognizer, then by start, and spans of different kinds may overlap. By
    default a validated email, IP address, card, phone number or IBAN is reported in any context,
    while social security and routing numbers require a supporting context word.

    Each row's full text is processed independently, so duplicate rows, null ids and other columns
    are preserved, and empty input gives empty output. Null or empty text has no spans.
    """
    return docs.withColumn(
        "pii_spans", _detect_spans(F.col("text"), recognizers, min_score)
    )


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace each span detected by :func:`find_pii` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. All rows and other columns are preserved;
    null text stays null.
    """
    with_spans = wrap_rows(
        docs,
        text=F.col("text"),
        spans=_detect_spans(F.col("text"), recognizers, min_score),
    )
    redacted_text = replace_spans(
        F.col("text"),
        F.col("spans"),
        lambda span: F.format_string("[%S]", span["kind"]),
    )
    return unwrap_rows(with_spans, text=redacted_text)
