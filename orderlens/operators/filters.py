"""Row filters over the payment and order feeds.

Filters keep every column unchanged and keep repeated rows: they never
de-duplicate.  NULLs are unknown and never pass a filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlens.functions.predicates import is_declined, is_declined_legitimate, is_legitimate
from orderlens.functions.timeutil import in_utc_year, time_column

DEFAULT_YEAR = 2025


def filter_declined(payments: DataFrame) -> DataFrame:
    """Payment attempts the provider declined (``status`` false)."""
    return payments.where(is_declined())


def filter_not_fraud(payments: DataFrame) -> DataFrame:
    """Payment attempts the fraud check judged legitimate (``fraude`` false)."""
    return payments.where(is_legitimate())


def filter_declined_legitimate(payments: DataFrame) -> DataFrame:
    """Attempts declined although the fraud check judged them legitimate."""
    return payments.where(is_declined_legitimate())


def filter_order_year(orders: DataFrame, year: int = DEFAULT_YEAR, column: str = "DATA_CRIACAO") -> DataFrame:
    """Orders created in UTC calendar year ``year`` (a pushed-down range).

    Times may also be feed text; malformed text is in no year.
    """
    return orders.where(in_utc_year(time_column(orders, column), year))
