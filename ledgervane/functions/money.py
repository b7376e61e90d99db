"""Exact decimal arithmetic on monetary amounts. Rounding is always HALF_UP (ties away from zero)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgervane.functions.numbers import coalesce_zero


def cast_decimal_or_fail(amount: Column, decimal_type: DecimalType) -> Column:
    """Cast `amount` to `decimal_type` with rounding. Overflow fails the job regardless of ANSI mode."""
    type_name = decimal_type.simpleString()
    overflow_error = F.raise_error(
        F.concat(F.lit(f"Amount too large for {type_name}: "), amount.cast("string"))
    )
    return F.coalesce(
        amount.try_cast(type_name), F.when(amount.isNotNull(), overflow_error)
    )


def line_amount(quantity_column: str = "received_outers") -> Column:
    """Return an order line's quantity times its expected unit price, rounded to cents, or 0 if either is null."""
    return coalesce_zero(
        F.round(F.col(quantity_column) * F.col("expected_unit_price_per_outer"), 2)
    )
