"""Strict parsing of numbers written as digits or English words."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wharfline.functions.text import as_column, quoted

DIGITS_PATTERN = r"\A[0-9]+\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
SCIENTIFIC_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# English number words.
_ONES = ("one", "two", "three", "four", "five", "six", "seven", "eight", "nine")
_TEENS = (
    "ten",
    "eleven",
    "twelve",
    "thirteen",
    "fourteen",
    "fifteen",
    "sixteen",
    "seventeen",
    "eighteen",
    "nineteen",
)
_TENS = ("twenty", "thirty", "forty", "fifty", "sixty", "seventy", "eighty", "ninety")
_SCALES = ("thousand", "million", "billion")


def nullify_non_finite(number: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    number = as_column(number)
    return F.when(F.abs(number) < float("inf"), number)


def parse_integer(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer; return null if invalid or out of range. Unlike a cast, reject whitespace."""
    text = as_column(text)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: Column | str, data_type: str) -> Column:
    """Parse a decimal with no exponent, rounding HALF_UP to the type's scale; return null if invalid or too large."""
    text = as_column(text)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(data_type))


def parse_cardinal(column_name: str, data_type: str = "bigint") -> Column:
    """Parse an integer in digits or words ('42', 'Forty-Two'), ignoring surrounding spaces; return null if invalid."""
    return F.expr(build_cardinal_sql(quoted(column_name))).try_cast(data_type)


def build_cardinal_sql(text_expr: str) -> str:
    """Build the SQL equivalent of `parse_cardinal` for the expression `text_expr`.

    The aggregate tracks two sums: `closed` for groups completed by a scale word, and `open` for the current group.
    """
    normalized = f"regexp_replace(lower(trim({text_expr})), '[ -]+(?:and[ -]+)?', ' ')"
    unit, ten, scale = (
        f"find_in_set(word, '{','.join(words)}')"
        for words in (_ONES + _TEENS, _TENS, _SCALES)
    )
    return f"""
        CASE WHEN trim({text_expr}) RLIKE r'{INTEGER_PATTERN}' THEN try_cast({text_expr} AS BIGINT)
             WHEN concat({normalized}, ' ') RLIKE r'{_build_cardinal_pattern()}' THEN aggregate(
                 split({normalized}, ' '),
                 struct(0L AS closed, 0L AS open),
                 (sums, word) -> struct(
                     sums.closed + if({scale} > 0, sums.open * bigint(pow(1000, {scale})), 0) AS closed,
                     CASE WHEN {scale} > 0 THEN 0
                          WHEN word = 'hundred' THEN sums.open * 100
                          WHEN {ten} > 0 THEN sums.open + ({ten} + 1) * 10
                          ELSE sums.open + {unit} END AS open),
                 sums -> sums.closed + sums.open)
        END"""


def _build_cardinal_pattern() -> str:
    """Build a regex that matches a well-formed cardinal number with one space after every word."""
    ones, teens, tens = (f"(?:{'|'.join(words)}) " for words in (_ONES, _TEENS, _TENS))
    below_hundred = f"(?:{tens}(?:{ones})?|{teens}|{ones})"
    group = f"{below_hundred}(?:hundred {below_hundred}?)?"
    scaled_groups = "".join(f"(?:{group}{scale} )?" for scale in reversed(_SCALES))
    return rf"\A(?:zero |{scaled_groups}(?:{group})?)\z"
