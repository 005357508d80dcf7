"""Exact arithmetic on monetary amounts. Only unrounded ratios use doubles."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    try_divide,
    try_mod,
    when,
)
from pyspark.sql.types import DecimalType

from tillroll.schemas import AMOUNT, PRICE

CENTS_TYPE = DecimalType(24, 2)

# Prices are exact multiples of 0.0001.
_FRACTIONS_PER_UNIT = 10**PRICE.scale


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def line_amount() -> Column:
    """Return quantity times unit price, or null if the quantity is null."""
    return col("quantity") * col("unit_price")


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(AMOUNT)


def line_total(where: Column | None = None) -> Column:
    """Return the `total` of `line_amount` over invoice lines, optionally filtered by `where`."""
    return sum_amount_parts(*amount_parts(), where)


def amount_parts() -> tuple[Column, Column]:
    """Split `line_amount` into whole currency units and ten-thousandths.

    Spark sums high-precision decimals as Java objects, which would dominate the cost of a revenue report. The two
    parts are summed separately as 64-bit integers instead, which is still exact for totals below 9 * 10**18.
    """
    quantity = col("quantity").cast("long")
    price = col("unit_price").cast(PRICE)
    fractions = quantity * (
        (price * _FRACTIONS_PER_UNIT).cast("long") % _FRACTIONS_PER_UNIT
    )
    units = quantity * price.cast("long") + whole_quotient(
        fractions, lit(_FRACTIONS_PER_UNIT)
    )
    return units, fractions % _FRACTIONS_PER_UNIT


def sum_amount_parts(
    units: Column, fractions: Column, where: Column | None = None
) -> Column:
    """Sum whole and fractional parts into a decimal total, optionally filtered by `where`."""
    units, fractions = (
        F.sum(part if where is None else when(where, part))
        for part in (units, fractions)
    )
    return (units + fractions * (Decimal(1) / _FRACTIONS_PER_UNIT)).cast(AMOUNT)


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with zero."""
    return coalesce(amount, lit(0)).cast(AMOUNT)


def ratio(numerator: Column | str, divisor: Column | str) -> Column:
    """Return the unrounded quotient, or null if the divisor is null or zero."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(divisor).cast("double")
    )


def growth(current: Column | str, earlier: Column | str) -> Column:
    """Return the growth rate relative to `earlier`. A null `current` is treated as zero, giving -1."""
    return ratio(zero_if_null(current) - _to_column(earlier), earlier)


def whole_quotient(numerator: Column | str, divisor: Column | str) -> Column:
    """Perform integer division, avoiding floating-point precision loss."""
    return call_function("div", numerator, divisor)


def rounded_ratio(
    numerator: Column | str, divisor: Column | str, kind: DecimalType = CENTS_TYPE
) -> Column:
    """Divide and round once, half away from zero, to the scale of `kind`. Return null for a null or zero divisor.

    High-precision decimal division already rounds to as few as six places, so double rounding can turn 0.0049999
    into 0.01. Subtracting the remainder first truncates the quotient one digit past the target scale.
    """
    scale_factor = 10 ** (kind.scale + 1)
    scaled = _to_column(numerator).cast(DecimalType(38, 4)) * scale_factor
    divisor = _to_column(divisor)
    return (try_divide(scaled - try_mod(scaled, divisor), divisor) / scale_factor).cast(
        kind
    )
