"""Exact decimal arithmetic for monetary amounts. Ties always round away from zero (HALF_UP).

Prices arrive as doubles, whose sums depend on row order. Casting them to decimals first makes
totals deterministic on any cluster and lets the gold tables reconcile to the cent.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnan, lit, try_divide, try_mod, when

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

# These types keep price * (1 - discount) * quantity within Spark's 38-digit decimal precision.
_PRICE_TYPE = "decimal(18,4)"
_RATE_TYPE = "decimal(7,4)"
_UNITS_TYPE = "decimal(9,0)"


def nan_to_null(value: Column) -> Column:
    """Replace NaN, which marks a missing value in spreadsheet data, with null."""
    return when(~isnan(value), value)


def is_valid_price(price: Column) -> Column:
    """Check that a price is finite and positive. NaN fails, as Spark orders it above infinity."""
    return (price > 0) & (price < float("inf"))


def discount_rate(discount: Column) -> Column:
    """Cast a discount fraction to four decimal places; return null if missing or on overflow."""
    return discount.try_cast(_RATE_TYPE)


def line_amount(
    price: Column, quantity: Column, discount: Column | None = None
) -> Column:
    """Compute the line amount to the cent, at full price if no discount column is given.

    The result is null if a required input is null, NaN or out of range.
    """
    unit_price = price.try_cast(_PRICE_TYPE)
    if discount is not None:
        unit_price = unit_price * (lit(Decimal(1)) - discount_rate(discount))
    return (unit_price * quantity.try_cast(_UNITS_TYPE)).try_cast(AMOUNT_TYPE)


def sum_amounts(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, or null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def or_zero(amount: Column | str) -> Column:
    """Coalesce a null total to 0."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide decimals and round once to two places; return null if the denominator is 0.

    Spark implicitly rounds a high-precision quotient to six places, which can turn 0.0049999 into
    0.005. Subtracting the remainder first truncates it to three places and avoids double rounding.
    """
    remainder = try_mod(numerator, denominator * lit(Decimal("0.001")))
    return F.round(try_divide(numerator - remainder, denominator), 2)


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percentage change from a previous total, or null if that total is null or 0."""
    return rounded_ratio((current - previous) * lit(Decimal(100)), previous).cast(
        TOTAL_TYPE
    )


def percent_share(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if the total is 0."""
    return try_divide(part.cast("double") * 100, total.cast("double"))
