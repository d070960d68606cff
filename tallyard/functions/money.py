"""Expressions for monetary amounts: rounding to cents, exact sums and two-decimal formatting for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, call_function, coalesce, isnan, lit, when

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"
AMOUNT_LIMIT = 1e15


def round_to_cents(amount: Column) -> Column:
    """Round to cents, half away from zero. Strings are rounded as written, doubles from their shortest decimal form."""
    return amount.cast(AMOUNT_TYPE)


def cast_to_total(amount: Column) -> Column:
    """Cast an amount to `TOTAL_TYPE`, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def exact_sum(amount: Column | str) -> Column:
    """Sum decimal amounts. The result is 0 for empty input and does not depend on row order."""
    return cast_to_total(F.sum(amount))


def sum_rounded_amounts(amounts: Column) -> Column:
    """Round each amount in an array to cents and return the exact sum."""
    zero = lit(0).cast(TOTAL_TYPE)
    return aggregate(
        amounts,
        zero,
        lambda total, amount: (total + round_to_cents(amount)).cast(TOTAL_TYPE),
    )


def is_below_limit(number_text: Column) -> Column:
    """Check whether the exact absolute value of a numeric string is less than `AMOUNT_LIMIT`."""
    magnitude = F.abs(number_text.cast("double"))
    rounded_up_to_limit = (magnitude == AMOUNT_LIMIT) & number_text.rlike(r"\A[-0.]*+9")
    return (magnitude < AMOUNT_LIMIT) | rounded_up_to_limit


def format_two_decimals(number: Column) -> Column:
    """Format a double like C's `%.2f`: round its exact binary value half to even, with no thousands separators.

    `format_string` would round the shortest decimal form instead and print 2.675 as 2.68. For magnitudes of
    2**63 and above, digits beyond those needed to identify the double are zeros.
    """

    def format_rounded(value: Column) -> Column:
        return call_function("format_number", value, lit("0.00"))

    # The shortest decimal form of a large double drops the cents, so handle the integer and fraction separately.
    decimal_value = number.cast("bigint") + format_rounded(number % 1).cast(AMOUNT_TYPE)
    return (
        when(isnan(number), "nan")
        .when(number == float("inf"), "inf")
        .when(number == float("-inf"), "-inf")
        .when(
            (F.abs(number) >= 1e12) & (F.abs(number) < 2.0**63),
            decimal_value.cast("string"),
        )
        .otherwise(format_rounded(number))
    )
