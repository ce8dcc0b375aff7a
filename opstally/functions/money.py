"""Exact arithmetic and formatting for amounts with ten decimal places."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bround,
    coalesce,
    concat,
    format_number,
    greatest,
    least,
    lit,
    negative,
    signum,
    split,
    struct,
    transform,
    try_divide,
    try_mod,
    when,
)

from opstally.functions.basics import ColumnOrName, to_column

AMOUNT_TYPE = "decimal(28,10)"

_INTEGER_TYPE = "decimal(38,0)"
_DIGITS_PER_STEP = 7
_NUMBER_PATTERN = r"\A[-+]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][-+]?0*[0-9]{1,4})?\z"


def _with_headroom(amount: ColumnOrName, digits: int) -> Column:
    # Spark reduces the scale when a result's precision would exceed 38 digits.
    return to_column(amount).cast(f"decimal({38 - digits},10)")


def add(left: ColumnOrName, right: ColumnOrName) -> Column:
    return _with_headroom(left, 1) + _with_headroom(right, 1)


def subtract(left: ColumnOrName, right: ColumnOrName) -> Column:
    return _with_headroom(left, 1) - _with_headroom(right, 1)


def multiply_amount(amount: ColumnOrName, factor: int) -> Column:
    return _with_headroom(amount, len(str(factor)) + 1) * factor


def sum_amount_array(amounts: ColumnOrName) -> Column:
    """Sum an array of amounts without losing precision."""
    return aggregate(amounts, _with_headroom(lit(0), 0), add)


def refund_amount(cost: ColumnOrName) -> Column:
    """Return the absolute value of a negative cost, or 0 for any other cost."""
    return greatest(negative(cost), lit(0))


def sum_charges(cost: ColumnOrName) -> Column:
    return F.sum(greatest(cost, lit(0)))


def sum_credits(cost: ColumnOrName) -> Column:
    """Sum the negative amounts, preserving the sign."""
    return F.sum(least(cost, lit(0)))


def sum_where(condition: ColumnOrName, amount: ColumnOrName) -> Column:
    """Sum ``amount`` over the rows matching ``condition``; 0 if no rows match."""
    return coalesce(F.sum(when(to_column(condition), to_column(amount))), lit(0))


def parse_amount(text: ColumnOrName) -> Column:
    """Parse decimal or scientific notation, rounding half away from zero; null if invalid."""
    text = to_column(text)
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast(AMOUNT_TYPE))


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int
) -> Column:
    """Return the exact quotient rounded half to even, or null if the denominator is 0.

    Spark's decimal division already rounds half up, which can turn a near-tie into an exact tie.
    To avoid double rounding, the remainder determines the rounding direction.
    """
    dividend = multiply_amount(F.abs(numerator), 10**places)
    divisor = _with_headroom(F.abs(denominator), 0)
    remainder = try_mod(dividend, divisor)
    quotient = try_divide(subtract(dividend, remainder), divisor).cast("decimal(32,0)")
    fraction = (signum(subtract(multiply_amount(remainder, 2), divisor)) + 2) / 4
    magnitude = bround(quotient + fraction.cast("decimal(2,2)")) * lit(
        Decimal(1).scaleb(-places)
    )
    rounded = when(signum(numerator) == signum(denominator), magnitude).otherwise(
        -magnitude
    )
    return rounded.cast(f"decimal(38,{places})")


def prorate(amount: ColumnOrName, part: ColumnOrName, total: ColumnOrName) -> Column:
    """Compute ``amount * part / total`` exactly, rounding half away from zero.

    ``total`` must be positive. The product can exceed the maximum decimal precision, where Spark
    would round it, so this uses long division over chunks of digits and carries the remainder.
    """

    def to_unscaled(value: ColumnOrName) -> Column:
        return (F.abs(value) * lit(10**10)).cast(_INTEGER_TYPE)

    def long_divide(operands: Column) -> Column:
        divisor = operands["whole"]

        def divide_chunk(acc: Column, chunk: Column) -> Column:
            dividend = (
                acc["rest"] * 10**_DIGITS_PER_STEP
                + chunk.cast(_INTEGER_TYPE) * operands["part"]
            )
            chunk_quotient = ((dividend - dividend % divisor) / divisor).cast(
                _INTEGER_TYPE
            )
            return make_state(
                acc["quotient"] * 10**_DIGITS_PER_STEP + chunk_quotient,
                dividend % divisor,
            )

        def round_half_up(acc: Column) -> Column:
            return acc["quotient"] + (2 * acc["rest"] >= divisor).cast("int")

        chunks = split(operands["amount"], rf"(?<=\d)(?=(\d{{{_DIGITS_PER_STEP}}})+\z)")
        return aggregate(
            chunks, make_state(lit(0), lit(0)), divide_chunk, round_half_up
        )

    def make_state(quotient: Column, remainder: Column) -> Column:
        return struct(quotient, remainder).cast(
            f"struct<quotient {_INTEGER_TYPE}, rest {_INTEGER_TYPE}>"
        )

    fields = {
        "amount": to_unscaled(amount).cast("string"),
        "part": to_unscaled(part),
        "whole": to_unscaled(total),
    }
    operands = struct(*[value.alias(name) for name, value in fields.items()])
    magnitude = transform(array(operands), long_divide)[0].cast("string")
    sign = when(signum(amount) * signum(part) < 0, "-").otherwise("")
    return concat(sign, magnitude, lit("E-10")).cast("decimal(38,10)")


def dollars_and_cents(amount: ColumnOrName) -> Column:
    """Format an amount as dollars, rounding half to even, e.g. ``$1,234.50`` or ``$-5.00``."""
    return concat(lit("$"), format_number(bround(amount, 2), 2))


def format_signed_dollars(amount: ColumnOrName) -> Column:
    """Format like ``dollars_and_cents``, but with the sign first, e.g. ``-$5.00``."""
    sign = when(to_column(amount) < 0, "-").otherwise("")
    return concat(sign, dollars_and_cents(F.abs(amount)))


def whole_dollars(amount: ColumnOrName) -> Column:
    """Format an amount as whole dollars, truncating toward zero, e.g. ``$1,234``."""
    return concat(lit("$"), format_number(subtract(amount, to_column(amount) % 1), 0))
