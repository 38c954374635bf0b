"""Formatting and normalization of phone numbers from call desks and user input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish numbers: the country prefix used by the call desks, and the length of a national number.
COUNTRY_PREFIX = "+34-"
NUMBER_DIGITS = 9


def format_phone(number: Column) -> Column:
    """A national number in the desks' spelling, such as ``+34-612345678``."""
    return F.concat(F.lit(COUNTRY_PREFIX), number.cast("string"))


def national_number(phone: Column | str) -> Column:
    """Return the last nine ASCII digits of a phone number in any format, or null if it has fewer."""
    digits = F.regexp_replace(phone, "[^0-9]+", "")
    return F.when(
        F.length(digits) >= NUMBER_DIGITS,
        F.substring(digits, -NUMBER_DIGITS, NUMBER_DIGITS),
    )


def usable_phone(phone: Column | str) -> Column:
    """Return the phone number unchanged, or null if it is empty."""
    return F.nullif(phone, F.lit(""))
