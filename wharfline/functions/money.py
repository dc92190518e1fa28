"""Exact monetary arithmetic for floating-point input amounts.

Floats are interpreted by their shortest decimal representation, so 2.005 rounds to 2.01 even though its binary
value is slightly lower. Rounding is HALF_UP (ties away from zero). Non-finite inputs and overflow return null.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from wharfline.functions.numbers import nullify_non_finite
from wharfline.functions.text import as_column

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"
RUPEE = "\u20b9"


def money_from_double(amount: Column | str) -> Column:
    """Convert a double to a decimal rounded to cents."""
    return as_column(amount).try_cast(MONEY_TYPE)


def money_from_float(amount: Column | str) -> Column:
    """Convert a single-precision float to a decimal rounded to cents, avoiding artifacts from widening to double."""
    amount = as_column(amount)
    # For values of 1e7 and above, Java versions before 19 print more digits than the float needs to round-trip.
    candidates = [
        F.format_string(f"%.{digits - 1}e", amount.cast("double"))
        for digits in (6, 7, 8, 9)
    ]
    shortest = F.coalesce(
        *(
            F.when(candidate.try_cast("float") == amount, candidate)
            for candidate in candidates
        )
    )
    return (
        F.when(F.abs(amount) < 1e7, amount.cast("string"))
        .when(F.abs(amount) < 1e17, shortest)
        .try_cast(MONEY_TYPE)
    )


def divide_money(amount: Column | str, divisor: Column | str) -> Column:
    """Divide a monetary amount by a double, rounding exactly to cents. Return null for a zero divisor.

    Floating-point division handles nearly every row. Only quotients that are very large or close to a half-cent
    rounding boundary fall back to the much slower decimal division.
    """
    amount = as_column(amount)
    divisor = nullify_non_finite(divisor)
    approx_cents = F.try_divide(amount.cast("double") * 100, divisor)
    magnitude = F.abs(approx_cents)
    is_safe_to_round = (magnitude < 1e11) & (
        F.abs(approx_cents - F.rint(approx_cents)) < 0.499
    )
    exact_cents = F.signum(approx_cents).cast("bigint") * _divide_to_exact_cents(
        F.abs(amount), F.abs(divisor)
    )
    cents = F.when(is_safe_to_round, F.rint(approx_cents).cast("bigint")).when(
        magnitude < 2e18, exact_cents
    )
    return (cents.cast("decimal(19,0)") * F.lit(Decimal("0.01"))).try_cast(MONEY_TYPE)


def multiply_money(amount: Column | str, rate: Decimal) -> Column:
    """Multiply a monetary amount by a rate, such as a tax rate, and round to cents."""
    return (as_column(amount) * F.lit(rate)).try_cast(MONEY_TYPE)


def total(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum. Return null if there are no non-null amounts."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def format_money(amount: Column | str, symbol: str = RUPEE) -> Column:
    """Format an amount with a leading currency symbol, thousands separators and two decimal places."""
    return F.concat(F.lit(symbol), F.format_number(amount, 2))


def _divide_to_exact_cents(amount: Column, divisor: Column) -> Column:
    def to_half_cents(divisor_type: str) -> Column:
        return F.call_function(
            "div", amount * 200, F.nullif(divisor.try_cast(divisor_type), F.lit(0))
        )

    # No single decimal type holds all 17 significant digits of both very small and very large divisors.
    half_cents = F.when(divisor < 1, to_half_cents("decimal(38,37)")).otherwise(
        to_half_cents("decimal(38,18)")
    )
    return F.shiftright(half_cents + 1, 1)
