"""Column expressions that find and replace text spans in near-linear time in the text length.

A span is a struct whose first fields are ``start`` (inclusive) and ``end`` (exclusive), both
zero-based code point offsets.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda reads it per element."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers with a Hillis-Steele scan."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc, lambda x, i: combine(x, F.zeroifnull(F.get(acc, i - stride)))
        )

    def exponents(array: Column) -> Column:
        return F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))

    return let(values, lambda array: F.aggregate(exponents(array), array, scan_step))


def matches(text: Column, pattern: str, context_chars: int) -> Column:
    """Find the leftmost non-overlapping matches of ``pattern``, which must never match empty text.

    Each span also includes the matched ``value`` and up to ``context_chars`` characters ``before``
    and ``after`` it. The context is truncated at adjacent matches.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return let(
            prefix_scan(lengths, lambda a, b: a + b),
            lambda ends: F.transform(
                values,
                lambda value, i: F.struct(
                    (ends[i] - F.length(value)).alias("start"),
                    ends[i].alias("end"),
                    value.alias("value"),
                    F.right(gaps[i], F.lit(context_chars)).alias("before"),
                    F.left(gaps[i + 1], F.lit(context_chars)).alias("after"),
                ),
            ),
        )

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda values: F.when(
            F.size(values) > 0,
            let(F.split(text, pattern), lambda gaps: build_spans(values, gaps)),
        ).otherwise(F.array()),
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in ``text``. Overlapping spans merge and use the first's replacement."""

    def rebuild_text(
        sorted_spans: Column, max_ends: Column, utf32_bytes: Column
    ) -> Column:
        # UTF-32 is fixed-width, so the cost of a slice depends on its length, not its offset.
        def slice_text(start: Column, end: Column) -> Column:
            slice_bytes = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), slice_bytes), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            previous_end = F.zeroifnull(F.get(max_ends, i - 1))
            segment = F.concat(
                slice_text(previous_end, span["start"]), replacement(span)
            )
            return F.when(span["start"] >= previous_end, segment)

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
        )

    replaced = let(
        F.sort_array(spans),
        lambda sorted_spans: let(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: let(
                F.encode(F.make_valid_utf8(text), "UTF-32"),
                lambda utf32_bytes: rebuild_text(sorted_spans, max_ends, utf32_bytes),
            ),
        ),
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)
