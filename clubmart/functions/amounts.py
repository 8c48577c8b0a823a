"""Exact decimal arithmetic for purchase and basket lines."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit


def line_price(unit_price_col: str = "unit_price") -> Column:
    """Multiply ``quantity`` by the unit price. The decimal(23,2) result cannot overflow."""
    return col("quantity") * col(unit_price_col)


def line_weight(unit_weight_col: str = "unit_weight_kg") -> Column:
    """Multiply ``quantity`` by the unit weight. The decimal(19,3) result cannot overflow."""
    return col("quantity") * col(unit_weight_col)


def or_zero(amount: Column | str) -> Column:
    """Coalesce a null sum or count to zero."""
    return coalesce(amount, lit(0))
