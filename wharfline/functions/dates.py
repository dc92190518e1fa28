"""Strict date and timestamp parsing, and calendar field helpers."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from wharfline.functions.text import as_column

_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def parse_date(text: Column | str, *patterns: str) -> Column:
    """Parse a date that exactly matches one of the patterns, or return null.

    A pattern combines `dd`, `MM` and `yyyy` (or `yy`, meaning 20yy) with any separators. Surrounding whitespace,
    missing digits and invalid dates return null, regardless of the session's parser policy and time zone.
    """
    text = as_column(text)
    return F.coalesce(
        *(_to_iso_date_string(text, pattern) for pattern in patterns)
    ).try_cast("date")


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp with `Z` or a UTC offset, or return null. Seconds are optional."""
    with_seconds = F.regexp_replace(text, r"(T\d\d:\d\d)(?=[Z+-])", "$1:00")
    return F.when(
        with_seconds.rlike(_ISO_TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp")
    )


def to_date_key(date: Column | str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)


def is_weekend(date: Column | str) -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return F.weekday(date) >= 5


def _to_iso_date_string(text: Column, pattern: str) -> Column:
    year_fmt = "yyyy" if "yyyy" in pattern else "yy"
    if sorted(re.findall("y+|M+|d+|[A-Za-z]", pattern)) != ["MM", "dd", year_fmt]:
        raise ValueError(
            f"a date pattern takes dd, MM and yyyy or yy, once each: {pattern!r}"
        )
    regex = re.sub("[yMd]", "[0-9]", re.escape(pattern).replace("yyyy", "(?!0000)yyyy"))
    parts = [
        F.substring(text, pattern.index(token) + 1, len(token))
        for token in (year_fmt, "MM", "dd")
    ]
    iso_text = text if pattern == f"{year_fmt}-MM-dd" else F.concat_ws("-", *parts)
    return F.when(
        text.rlike(rf"\A{regex}\z"),
        iso_text if year_fmt == "yyyy" else F.concat(F.lit("20"), iso_text),
    )
