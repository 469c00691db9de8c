"""Line-level quality filtering: remove low-quality lines, then flag documents that lost too much.

Line cleaning and text statistics each take one pass over the documents, without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import dense_ranks, segment_ids, stable_argsort
from fleetgauge.llm.frames import unwrap_rows, wrap_rows
from fleetgauge.llm.spans import let
from fleetgauge.llm.tasks import map_text_chunks
from fleetgauge.llm.words import Words, split_words

REMOVAL_REASONS = ("navigation", "boilerplate", "punctuation")
SYMBOLS = b"#*$%&|<>"

# Common link and button labels, in lowercase.
NAVIGATION_LABELS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next",
    "next page",
    "previous",
    "previous page",
    "read more",
    "search",
    "share",
    "sign in",
    "sign up",
    "skip to content",
)

# Phrases from site-wide legal and technical notices, in lowercase.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "todos los derechos reservados",
    "tous droits réservés",
    "use cookies",
    "uses cookies",
    "©",
)

_MENU_SEPARATOR = r" [|»›>•·/] "
_NOISE = r"[#*$%&|<>{}=~^]|[!?]{2,}+"
_THROUGH_LAST_SENTENCE = r"(?s)^.*(?:[.!?…:][\"'”’»)\]]?(?!\S)|[。！？।؟])"


@dataclass(frozen=True)
class LineRules:
    """Line removal rules and the maximum fraction of text a document may lose.

    navigation: the line is one of ``navigation_labels``, or has three or more items delimited by
        menu separators, averaging at most ``max_menu_item_chars`` characters.
    boilerplate: the line has at most ``max_notice_chars`` characters and contains one of
        ``boilerplate_phrases``.
    punctuation: complete sentences cover less than ``min_sentence_share`` of the line, or it has
        three or more symbols or runs like ``!!`` at a density above ``max_noise_per_char``.
    """

    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    max_menu_item_chars: int = 30
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_notice_chars: int = 200
    min_sentence_share: float = 0.25
    max_noise_per_char: float = 0.05
    max_lost_share: float = 0.5

    def fault(self, line: Column) -> Column:
        """Return the first match in :data:`REMOVAL_REASONS`, or null for a valid or blank line."""

        def classify(n_chars: Column, normalized: Column) -> Column:
            n_items = F.regexp_count(line, F.lit(_MENU_SEPARATOR)) + 1
            is_menu = n_items >= F.greatest(
                F.lit(3), n_chars / self.max_menu_item_chars
            )
            is_notice = F.exists(
                F.lit(list(self.boilerplate_phrases)), lambda p: normalized.contains(p)
            )
            sentence_chars = F.length(F.regexp_extract(line, _THROUGH_LAST_SENTENCE, 0))
            noise_count = F.regexp_count(line, F.lit(_NOISE))
            is_noisy = noise_count > F.greatest(
                F.lit(2), n_chars * self.max_noise_per_char
            )
            return (
                F.when(~line.rlike(r"\S"), None)
                .when(normalized.isin(*self.navigation_labels) | is_menu, "navigation")
                .when(is_notice, "boilerplate")
                .when(
                    (sentence_chars < n_chars * self.min_sentence_share) | is_noisy,
                    "punctuation",
                )
            )

        def normalize_if_short(n_chars: Column) -> Column:
            return F.when(
                n_chars <= self.max_notice_chars, F.lower(F.btrim(line, F.lit(" \t\r")))
            )

        return let(
            F.length(line),
            lambda n: let(normalize_if_short(n), lambda s: classify(n, s)),
        )


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Apply the line rules and add the cleaned text and removal metrics to each document.

    ``clean_text`` holds the retained lines, ``removed_lines`` counts removed lines by reason, and
    ``lost_share`` is the fraction of line characters removed. ``kept`` is true if non-blank text
    remains and ``lost_share`` is at most ``rules.max_lost_share`` (inclusive).

    Null text is treated as empty: ``lost_share`` is 0 and ``kept`` is false. Each row's full text
    is processed independently, so duplicate rows, null ids and other columns are preserved, and
    empty input gives empty output.
    """
    lines = F.transform(
        F.split(F.coalesce("text", F.lit("")), "\n"),
        lambda line: F.struct(line.alias("line"), rules.fault(line).alias("fault")),
    )

    def count_chars(line_structs: Column) -> Column:
        return F.aggregate(
            line_structs, F.lit(0), lambda acc, x: acc + F.length(x["line"])
        )

    def count_removed(reason: str) -> Column:
        return F.size(F.filter("lines", lambda x: x["fault"] == reason)).alias(reason)

    retained = F.filter("lines", lambda x: x["fault"].isNull())
    removed = F.filter("lines", lambda x: x["fault"].isNotNull())
    cleaned = wrap_rows(docs, lines=lines).withColumns(
        {
            "clean_text": F.array_join(retained["line"], "\n"),
            "lost_share": F.zeroifnull(
                F.try_divide(count_chars(removed), count_chars(F.col("lines")))
            ),
        }
    )
    return unwrap_rows(
        cleaned,
        clean_text=F.col("clean_text"),
        removed_lines=F.struct(*map(count_removed, REMOVAL_REASONS)),
        lost_share=F.col("lost_share"),
        kept=(F.col("lost_share") <= rules.max_lost_share)
        & F.col("clean_text").rlike(r"\S"),
    )


def _in_repeated_window(words: Words, text_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words in trigrams that occur more than once in the same text."""
    vocab_size = len(words.vocabulary)
    codes = words.codes
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    trigrams = (
        dense_ranks(codes[starts] * vocab_size + codes[starts + 1])[0] * vocab_size
        + codes[starts + 2]
    )
    order = stable_argsort(trigrams)
    starts, trigrams = starts[order], trigrams[order]
    duplicates = np.flatnonzero(
        (np.diff(trigrams) == 0) & (np.diff(text_ids[starts]) == 0)
    )
    mask = np.zeros(len(codes), bool)
    for offset in range(3):
        mask[starts[duplicates] + offset] = mask[starts[duplicates + 1] + offset] = True
    return mask


def _word_statistics(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts, lower=False)
    text_ids = segment_ids(words.bounds)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, word_values, len(texts)).astype(np.int64)

    continuation_bytes = np.diff(
        words.text_bounds - words.code_points_before(words.text_bounds)
    )
    symbol_offsets = np.flatnonzero(
        np.isin(words.data, np.frombuffer(SYMBOLS, np.uint8), kind="sort")
    )
    columns = {
        "n_words": np.diff(words.bounds),
        "word_chars": sum_per_text(words.ends - words.starts) - continuation_bytes,
        "n_symbols": np.diff(np.searchsorted(symbol_offsets, words.text_bounds)),
        "n_repeat_words": sum_per_text(_in_repeated_window(words, text_ids)),
    }
    return pa.record_batch(columns).to_struct_array()


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the counts used by document-level quality rules.

    The columns are ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters in
    :data:`SYMBOLS`; ``n_dup_lines``, non-blank lines that duplicate an earlier line; and
    ``n_repeat_words``, words in a repeated trigram. Words are split on ASCII whitespace, and null
    text gives zeros.
    """
    counts_schema = "n_words long, word_chars long, n_symbols long, n_repeat_words long"
    lines = F.filter(
        F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: line.rlike(r"\S")
    )
    with_counts = wrap_rows(
        docs,
        counts=map_text_chunks(_word_statistics, F.col("text"), counts_schema),
        repeats=let(lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))),
    )
    return unwrap_rows(
        with_counts,
        n_words=F.col("counts.n_words"),
        word_chars=F.col("counts.word_chars"),
        n_symbols=F.col("counts.n_symbols"),
        n_dup_lines=F.col("repeats").cast("long"),
        n_repeat_words=F.col("counts.n_repeat_words"),
    )
