"""Monetary expressions. Amounts stay decimal until published so that totals do not depend on summation order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit


def line_amount() -> Column:
    """Return the signed order line amount after discount, or null if quantity, price or discount is null."""
    return expr("quantity * unit_price * (1 - discount)")


def total(values: Column | str) -> Column:
    """Sum ``values``, returning 0 for empty or all-null input."""
    return coalesce(F.sum(values), lit(0))


def round_to_cents(amount: Column | str) -> Column:
    """Round a decimal amount to two places, half away from zero, and cast it to double."""
    return F.round(amount, 2).cast("double")


def as_doubles(frame: DataFrame, *columns: str) -> DataFrame:
    """Cast decimal amounts to double, as the last step before publishing."""
    return frame.withColumns({name: col(name).cast("double") for name in columns})
