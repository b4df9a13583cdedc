"""Pricing expressions.  Money is a binary double and is never rounded."""

from __future__ import annotations

from pyspark.sql import Column

from orderlens.functions._cols import ColumnOrName, as_column


def as_double(c: ColumnOrName) -> Column:
    """Widen a numeric column to double (exact for the feed's magnitudes)."""
    return as_column(c).cast("double")


def order_total(
    price: ColumnOrName = "VALOR_UNITARIO", quantity: ColumnOrName = "QUANTIDADE"
) -> Column:
    """Unit price times quantity in double precision; NULL if either is NULL.

    ``0.1 * 3`` gives ``0.30000000000000004`` on purpose: totals are exact
    binary products, so sums downstream are not double-rounded.
    """
    return as_double(price) * as_double(quantity)
