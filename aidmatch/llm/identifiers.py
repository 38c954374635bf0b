"""Column expressions that detect direct identifiers (PII) in text and replace text spans.

A span is a struct ``(kind, start, end, value)``, with offsets in code points and an exclusive end.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from aidmatch.llm.expressions import let, prefix_scan

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")
SPANS_TYPE = "array<struct<kind: string, start: int, end: int, value: string>>"

# Lookbehinds and possessive quantifiers do not change the matches. They bound time and stack use on very long runs.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_PATTERN = r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD_PATTERN = r"[0-9](?:[ -]?[0-9])++"
_PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"
_VALID_OCTETS_PATTERN = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"


def empty_spans() -> Column:
    return F.array().cast(SPANS_TYPE)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(digits: Column) -> Column:
    """Check that the value has 13 to 19 digits and a valid Luhn checksum."""

    def luhn_term(position: Column) -> Column:
        digit = F.substr(digits, -position, F.lit(1)).cast("int")
        return F.when((position % 2 == 1) | (digit == 9), digit).otherwise(
            digit * 2 % 9
        )

    checksum = F.aggregate(
        F.sequence(F.lit(1), F.length(digits)),
        F.lit(0),
        lambda acc, position: acc + luhn_term(position),
    )
    return F.when(F.length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)


def matches(text: Column, pattern: str, kind: str) -> Column:
    """Return the leftmost non-overlapping matches as spans, deriving offsets from the match and gap lengths."""

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_spans(ends: Column) -> Column:
            def build_span(value: Column, i: Column) -> Column:
                return F.struct(
                    F.lit(kind), ends[i + 1] - F.length(value), ends[i + 1], value
                )

            return F.transform(values, build_span)

        return let(
            prefix_scan(
                F.transform(
                    values, lambda value, i: F.length(gaps[i]) + F.length(value)
                ),
                add,
            ),
            build_spans,
        )

    def to_spans_or_empty(values: Column) -> Column:
        spans = let(
            F.split(text, pattern), lambda gaps: locate_matches(values, gaps)
        ).cast(SPANS_TYPE)
        return F.when(F.size(values) > 0, spans).otherwise(empty_spans())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), to_spans_or_empty)


def find_identifiers(text: Column) -> Column:
    """Find email addresses, IPv4 addresses, card numbers and international phone numbers, ordered by kind, then start.

    Each kind is matched independently, so spans of different kinds may overlap. A match that fails validation
    is dropped entirely.
    """

    def find_valid_matches(
        kind: str, pattern: str, is_valid: Callable[[Column], Column]
    ) -> Column:
        return F.filter(
            matches(text, pattern, kind), lambda span: is_valid(span["value"])
        )

    numeric_spans = F.concat(
        find_valid_matches(
            "ip", _IP_PATTERN, lambda value: value.rlike(_VALID_OCTETS_PATTERN)
        ),
        find_valid_matches(
            "card",
            _CARD_PATTERN,
            lambda value: let(_extract_digits(value), _is_card_number),
        ),
        find_valid_matches(
            "phone",
            _PHONE_PATTERN,
            lambda value: F.length(_extract_digits(value)).between(9, 15),
        ),
    )
    return F.concat(
        F.when(text.contains("@"), matches(text, _EMAIL_PATTERN, "email")).otherwise(
            empty_spans()
        ),
        F.when(text.rlike("[0-9]"), numeric_spans).otherwise(empty_spans()),
    )


def normalize_entity(span: Column) -> Column:
    """Return a canonical ``kind:value`` key for a span: digits only for cards and phones, lowercase otherwise."""
    normalized_value = F.when(
        span["kind"].isin("card", "phone"), _extract_digits(span["value"])
    ).otherwise(F.lower(span["value"]))
    return F.concat_ws(":", span["kind"], normalized_value)


def with_substring_extractor(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Call ``body`` with a function that maps ``(start, end)`` to that substring of the text.

    ``substring`` would rescan the text from the start on every call, so slices come from a fixed-width UTF-32 copy.
    Each slice is prefixed with a BOM for the decoder to strip, so that a BOM belonging to the text is preserved.
    """

    def make_extractor(utf32_bytes: Column) -> Callable[[Column, Column], Column]:
        bom = F.lit("\ufeff".encode("utf-32-be"))
        return lambda start, end: F.decode(
            F.concat(bom, F.substr(utf32_bytes, 4 * start + 1, 4 * (end - start))),
            "UTF-32",
        )

    return let(
        F.encode(text, "UTF-32"), lambda utf32_bytes: body(make_extractor(utf32_bytes))
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in the text. Overlapping spans are merged and use the earliest, then longest, one's replacement."""

    def to_sortable_struct(span: Column) -> Column:
        fields = {
            "start": span["start"],
            "longest": -span["end"],
            "end": span["end"],
            "new": replacement(span),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def rebuild_text(sorted_spans: Column, max_ends: Column) -> Column:
        def concat_segments(substring: Callable[[Column, Column], Column]) -> Column:
            def build_segment(span: Column, i: Column) -> Column:
                return F.when(
                    span["start"] >= max_ends[i],
                    F.concat(substring(max_ends[i], span["start"]), span["new"]),
                )

            return F.concat_ws(
                "",
                F.transform(sorted_spans, build_segment),
                substring(F.element_at(max_ends, -1), F.length(text)),
            )

        return with_substring_extractor(text, concat_segments)

    def replace_sorted_spans(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: rebuild_text(sorted_spans, max_ends),
        )

    return F.when(
        F.size(spans) > 0,
        let(F.sort_array(F.transform(spans, to_sortable_struct)), replace_sorted_spans),
    ).otherwise(text)
