"""Strict parsers for text feed fields. Invalid values parse to null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    lit,
    substring_index,
    try_make_timestamp,
    unix_seconds,
    when,
)

# The space character and all control characters below it, U+0000 to U+0020.
TRIM_CHARS = "".join(map(chr, range(0x21)))

INTEGER_PATTERN = r"\A[\x00-\x20]*[+-]?[0-9]+[\x00-\x20]*\z"

# Access log timestamp format: dd/MM/yyyy:HH:mm:ss.
LOG_TIME_PATTERN = (
    r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def trim_ascii(text: Column) -> Column:
    """Strip ``TRIM_CHARS`` from both ends of ``text``. Non-ASCII whitespace is preserved."""
    return btrim(text, lit(TRIM_CHARS))


def is_non_empty(column_name: str) -> Column:
    """Return true where the string column is neither null nor empty."""
    return col(column_name).isNotNull() & (col(column_name) != "")


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse ``text`` as an integer of ``data_type``, returning null if invalid or out of range.

    Accepts an optional sign followed by ASCII digits, optionally padded with ``TRIM_CHARS``.
    """
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_log_time(text: Column, zone: str = "UTC") -> Column:
    """Parse a zero-padded access log timestamp (1970 or later) in ``zone`` to epoch seconds."""

    def extract_int(start: int, length: int = 2) -> Column:
        return text.substr(start, length).try_cast("int")

    year = extract_int(7, 4)
    timestamp = try_make_timestamp(
        year,
        extract_int(4),
        extract_int(1),
        extract_int(12),
        extract_int(15),
        extract_int(18),
        lit(zone),
    )
    return when(text.rlike(LOG_TIME_PATTERN) & (year >= 1970), unix_seconds(timestamp))


def url_path(url: Column | str) -> Column:
    """Strip the query string and fragment from a URL."""
    return substring_index(substring_index(url, "?", 1), "#", 1)


def url_section(path: Column | str) -> Column:
    """Return the path up to its second slash, e.g. ``/item`` for ``/item/7``."""
    return substring_index(path, "/", 2)
