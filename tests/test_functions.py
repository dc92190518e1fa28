"""Tests for column functions against Python reference implementations."""

import math
import random
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, collect_rows
from wharfline.functions.dates import (
    to_date_key,
    is_weekend,
    parse_date,
    parse_iso_timestamp,
)
from wharfline.functions.money import (
    divide_money,
    format_money,
    money_from_double,
    money_from_float,
)
from wharfline.functions.numbers import parse_cardinal, parse_decimal, parse_integer
from wharfline.functions.rules import (
    bonus_rate,
    masked_name,
    number_from_text,
    register_python_rule,
    register_rules,
)
from wharfline.functions.text import (
    extract_file_name_part,
    build_full_name,
    join_non_null_names,
)

SMALL_NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen "
    "seventeen eighteen nineteen"
).split()
TENS_WORDS = "twenty thirty forty fifty sixty seventy eighty ninety".split()


def number_to_words(number):
    for scale, word in (
        (10**9, "billion"),
        (10**6, "million"),
        (1000, "thousand"),
        (100, "hundred"),
    ):
        if number >= scale:
            quotient, remainder = divmod(number, scale)
            return f"{number_to_words(quotient)} {word}" + (
                f"{' and ' if remainder < 100 else ' '}{number_to_words(remainder)}"
                if remainder
                else ""
            )
    if number < 20:
        return SMALL_NUMBER_WORDS[number]
    return TENS_WORDS[number // 10 - 2] + (
        f"-{SMALL_NUMBER_WORDS[number % 10]}" if number % 10 else ""
    )


def round_to_cents(amount):
    cents = math.floor(abs(amount) * 100 + Fraction(1, 2))
    return (
        Decimal(cents if amount >= 0 else -cents).scaleb(-2) if cents < 10**18 else None
    )


@pytest.fixture
def check(frame):
    """Return a helper asserting that an expression on column `x` maps each input to its expected value."""

    def assert_cases(data_type, expression, cases):
        actual_rows = collect_rows(
            frame(f"x {data_type}", [(value,) for value in cases]).select(expression)
        )
        assert (
            dict(zip(cases, (value for (value,) in actual_rows), strict=True)) == cases
        )

    return assert_cases


def test_parse_integer_is_strict(check):
    invalid_cases = dict.fromkeys(
        [" 1", "1 ", "1\n", "1.0", "1e2", "", "+", "2147483648", "٣", None]
    )
    check(
        "string",
        parse_integer("x", "int"),
        {"+007": 7, "-2147483648": -(2**31), **invalid_cases},
    )


def test_parse_decimal_rounds_half_away_from_zero(check):
    cases = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "99999999.995": None,
        "1e2": None,
        "NaN": None,
    }
    check("string", parse_decimal("x", "decimal(10,2)"), cases)


def test_number_words_round_trip(spark, check):
    rng = random.Random(1)
    numbers = [
        *range(125),
        *(rng.randrange(10**digits) for digits in range(3, 13) for _ in range(30)),
    ]
    cases = {
        rng.choice((str.upper, str.title, str.lower))(number_to_words(number)): number
        for number in numbers
    }
    check("string", parse_cardinal("x"), cases)
    number_from_text.register(spark)
    check("string", F.expr("number_from_text(x)"), cases)


def test_parse_cardinal_returns_null_for_invalid_text(check):
    phrases = [
        "",
        "and",
        "one two",
        "thousand",
        "ten apples",
        "one point five",
        "three billion",
    ]
    invalid_cases = dict.fromkeys([*phrases, None])
    check(
        "string",
        parse_cardinal("x", "int"),
        {" 12 ": 12, " twelve  hundred ": 1200, **invalid_cases},
    )


def test_parse_date_is_strict(check):
    invalid_cases = dict.fromkeys(
        [
            "23-02-29",
            "24-2-3",
            "24-02-03 ",
            "24/02/03",
            "0000-01-01",
            "+2024-02-03",
            "",
            None,
        ]
    )
    valid_cases = {
        "99-12-31": date(2099, 12, 31),
        "2024-02-29": date(2024, 2, 29),
        "1582-10-10": date(1582, 10, 10),
    }
    check(
        "string",
        parse_date("x", "yy-MM-dd", "yyyy-MM-dd"),
        {**valid_cases, **invalid_cases},
    )
    check(
        "string",
        parse_date("x", "dd.MM.yyyy"),
        {"01.02.2003": date(2003, 2, 1), "01x02x2003": None},
    )


@pytest.mark.parametrize(
    "pattern", ["d-MM-yyyy", "yyyy-MM", "dd-MMM-yyyy", "yyyy-MM-dd HH"]
)
def test_parse_date_rejects_unsupported_patterns(spark, pattern):
    with pytest.raises(ValueError, match="date pattern"):
        parse_date("x", pattern)


def test_weekend_flag_and_date_key(check):
    check(
        "date",
        is_weekend("x"),
        {date(2024, 3, day): day in (2, 3) for day in range(1, 8)},
    )
    check("date", to_date_key("x"), {date(1985, 3, 7): 19850307, None: None})


def test_parse_iso_timestamp_is_independent_of_session_timezone(check, settings):
    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    noon_utc = datetime(2024, 1, 1, 12, tzinfo=UTC)
    valid_cases = dict.fromkeys(
        ["2024-01-01T12:00:00Z", "2024-01-01T17:30:00+05:30", "2024-01-01T11:00-0100"],
        noon_utc,
    )
    check(
        "string",
        parse_iso_timestamp("x"),
        {**valid_cases, **dict.fromkeys(["2024-13-01T00:00:00Z", "2024", "now"])},
    )


def test_money_from_double_rounds_shortest_decimal_representation(check):
    values = [
        2.005,
        -2.005,
        1.0049999999999999,
        0.1 + 0.2,
        1e-300,
        9.999999999999998e15,
        1e16,
    ]
    expected = {value: round_to_cents(Fraction(repr(value))) for value in values}
    check(
        "double", money_from_double("x"), {**expected, math.inf: None, math.nan: None}
    )


def test_money_from_float_rounds_shortest_decimal_representation(check):
    rng = random.Random(2)
    values = [
        1.005,
        33554448,
        1e11,
        2.15e9,
        *(rng.uniform(-1, 1) * 10 ** rng.randrange(18) for _ in range(3000)),
    ]
    floats = [np.float32(value) for value in values]
    check(
        "float",
        money_from_float("x"),
        {float(value): round_to_cents(Fraction(str(value))) for value in floats},
    )


def test_divide_money_matches_exact_arithmetic(frame):
    rng = random.Random(3)
    divisors = [
        2.0,
        8.0,
        0.4,
        -1.6,
        3.0,
        1e-18,
        1.2345678901234567e-12,
        1.9999999999999998,
        1e18,
        1e300,
        5e-324,
    ]
    amounts = [
        0,
        1,
        5,
        -5,
        10**18 - 1,
        *(rng.randrange(10 ** rng.randrange(1, 18)) for _ in range(150)),
    ]
    rows = [
        (Decimal(cents).scaleb(-2), divisor)
        for cents in amounts
        for divisor in divisors
    ]
    expected = [
        (*row, round_to_cents(Fraction(row[0]) / Fraction(repr(row[1]))))
        for row in rows
    ]
    invalid_rows = [(Decimal(1), divisor) for divisor in (0.0, math.inf, None)]
    result_df = frame("a decimal(18,2), b double", rows + invalid_rows).withColumn(
        "c", divide_money("a", "b")
    )
    assert collect_rows(result_df) == expected + [(*row, None) for row in invalid_rows]


def test_format_money_adds_thousands_separators(check):
    cases = {Decimal("30695.8"): "₹30,695.80", Decimal("-0.5"): "₹-0.50", None: None}
    check("decimal(18,2)", format_money("x"), cases)


def test_name_concatenation_handles_null_parts(frame):
    names = frame(
        "a string, b string", [("A", "B"), ("A", None), (None, ""), (None, None)]
    )
    expected = [("A B", "A B"), (None, "A"), (None, ""), (None, None)]
    assert_rows_equal(
        names.select(build_full_name("a", "b"), join_non_null_names("a", "b")), expected
    )


def test_extract_file_name_part(check):
    check(
        "string",
        extract_file_name_part("x", 1),
        {"a_b.c/emp_east_1.csv": "east", "emp.x_y": None, "emp_.csv": ""},
    )


def test_rules_match_between_dataframe_api_and_sql(spark, frame):
    rows = [
        ("Rajesh", "Driver", 51),
        ("Al", "driver", 29),
        ("😀b😀", "driver", 50),
        (None, None, None),
    ]
    people = frame("`full name` string, role string, age int", rows)
    expected = [
        ("Ra****h", Decimal("0.15")),
        ("Al", Decimal("0.05")),
        ("😀b****😀", 0),
        (None, 0),
    ]
    assert_rows_equal(
        people.select(masked_name("full name"), bonus_rate("role", "age")), expected
    )
    register_rules(spark)
    assert_rows_equal(
        spark.sql(
            "SELECT masked_name(`full name`), bonus_rate(role, age) FROM {p}", p=people
        ),
        expected,
    )


def test_python_rules_work_in_dataframe_api_and_sql(spark, frame):
    length_udf = register_python_rule(
        spark, "python_length", lambda text: len(text or ""), "int"
    )
    words = frame("word string", [("abc",), (None,)])
    assert_rows_equal(words.select(length_udf("word")), [(3,), (0,)])
    assert_rows_equal(words.selectExpr("python_length(word)"), [(3,), (0,)])
