"""Parse dates, prices and volumes from vendor strings. Invalid input never raises an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    ltrim,
    substring,
    substring_index,
    trim,
    when,
)

# Decimal, scientific or infinite. Spark's cast alone would also accept '1d', '0x1p3' and 'nan'.
_NUMBER_PATTERN = (
    r"\A *+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:inf(?:inity)?)) *+\z"
)
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_BIGINT_LIMIT = 2.0**63


def parse_iso_date(text: Column) -> Column:
    """Parse a date, returning null unless the entire string is a valid ``yyyy-MM-dd``."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def leading_date(text: Column) -> Column:
    """Parse the ``yyyy-MM-dd`` prefix of the trimmed string, ignoring any time or offset."""
    return parse_iso_date(substring(ltrim(text), 1, 10))


def is_blank(text: Column) -> Column:
    """Check whether the string is null, empty or only spaces."""
    return text.isNull() | (trim(text) == "")


def is_number(text: Column) -> Column:
    """Check whether :func:`number` can parse the string."""
    return number(text).isNotNull()


def number(text: Column) -> Column:
    """Parse a double, returning null if invalid. The result may be infinite but is never NaN."""
    return when(_is_castable(text), text.try_cast("double"))


def volume(text: Column) -> Column:
    """Parse a volume, truncating toward zero. Return 0 if it is invalid or overflows a bigint."""
    return coalesce(when(is_number(text), _parse_integer_part(text)), lit(0))


def volume_is_altered(text: Column) -> Column:
    """Check whether :func:`volume` changes a valid number through truncation or overflow."""
    has_fraction = when(
        _is_scientific(text), text.try_cast("double") % 1 != 0
    ).otherwise(text.rlike(r"\.0*+[1-9]"))
    return is_number(text) & (_parse_integer_part(text).isNull() | has_fraction)


def _is_castable(text: Column) -> Column:
    """Check whether the string can safely be passed to ``try_cast``.

    Nearly all values start with 1-9 and end in a digit; these take a fast path that skips the regex.
    """
    ends_in_digit = substring(text.cast("binary"), -1, 1).between(lit(b"0"), lit(b"9"))
    return ((text >= "1") & (text < ":") & ends_in_digit) | text.rlike(_NUMBER_PATTERN)


def _is_scientific(text: Column) -> Column:
    return text.contains("e") | text.contains("E")


def _parse_integer_part(text: Column) -> Column:
    """Parse the integer part as a bigint.

    Plain decimals are truncated as strings, because a double loses precision beyond 2**53.
    """
    double_value = text.try_cast("double")
    truncated_value = when(
        double_value < _BIGINT_LIMIT, double_value.try_cast("bigint")
    )
    integer_digits = substring_index(trim(text), ".", 1)
    return (
        when(_is_scientific(text), truncated_value)
        .when(integer_digits.isin("", "+", "-"), 0)
        .otherwise(integer_digits.try_cast("bigint"))
    )
