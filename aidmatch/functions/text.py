"""Cleaning and formatting of names, identifiers and free text."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the form strips: Unicode whitespace (up to U+3000) and the four ASCII separator control characters.
FORM_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
UNICODE_WHITESPACE = FORM_WHITESPACE.replace("\x1c\x1d\x1e\x1f", "")

_NON_ASCII_BMP_RANGE = range(0x80, 0x10000)


def is_filled(text: Column | str) -> Column:
    """Return true if the value is neither null nor empty. The result is never null."""
    return F.coalesce(F.octet_length(text) > 0, F.lit(False))


def strip(text: Column | str, space: str = FORM_WHITESPACE) -> Column:
    """Remove all leading and trailing whitespace, not just spaces."""
    return F.btrim(text, F.lit(space))


def is_blank(text: Column | str) -> Column:
    """Return true if the value is null, empty or only whitespace."""
    return ~is_filled(strip(text))


def clean_message(text: Column | str) -> Column:
    """Trim an optional message. Empty input becomes null; whitespace-only input becomes ``''``."""
    return strip(F.nullif(text, F.lit("")))


@cache
def _build_accent_map() -> dict[str, str]:
    """Map each letter that canonically decomposes into an ASCII letter plus accents to that ASCII letter."""
    decomposed = {
        chr(code_point): unicodedata.normalize("NFD", chr(code_point))
        for code_point in _NON_ASCII_BMP_RANGE
    }
    return {
        letter: parts[0]
        for letter, parts in decomposed.items()
        if len(parts) > 1 and parts[0].isascii() and parts[0].isalpha()
    }


def fold_accents(text: Column | str) -> Column:
    """Replace accented Latin letters with their ASCII base letter, leaving other characters unchanged."""
    accent_map = _build_accent_map()
    return F.translate(text, "".join(accent_map), "".join(accent_map.values()))


def format_person_id(side: str, number: Column | str) -> Column:
    """Format a person ID, e.g. ``affected_00042``, zero-padded to five digits and never truncated."""
    return F.when(F.isnotnull(number), F.format_string(f"{side}_%05d", number))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words without accents, preserving order."""
    # Uppercase first so that letters such as the sharp s match their uppercase forms.
    normalized = F.regexp_replace(fold_accents(F.lower(F.upper(text))), r"\p{Mn}", "")
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)
