"""Derived columns on the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import as_double, order_total
from orderlens.functions.timeutil import parse_feed_time, utc_year


def derive_order_total(orders: DataFrame, name: str = "valor_total") -> DataFrame:
    """Append ``valor_total`` = unit price x quantity (double, unrounded)."""
    return orders.withColumn(name, order_total())


def order_amounts_as_double(orders: DataFrame) -> DataFrame:
    """Order id with unit price and quantity widened to double."""
    return orders.select(
        "ID_PEDIDO",
        as_double("VALOR_UNITARIO").alias("preco"),
        as_double("QUANTIDADE").alias("quantidade"),
    )


def order_year(orders: DataFrame) -> DataFrame:
    """Order id, creation time and its UTC calendar year ``ano``."""
    return orders.select("ID_PEDIDO", "DATA_CRIACAO", utc_year("DATA_CRIACAO").alias("ano"))


def with_processing_time(payments: DataFrame, name: str = "processado_em") -> DataFrame:
    """Append the parsed processing time (UTC; NULL when the text is not a feed time)."""
    return payments.withColumn(name, parse_feed_time("data_processamento"))


def parse_processing_time(payments: DataFrame) -> DataFrame:
    """Payment id, processing time text and its parsed instant ``processado_em``."""
    return payments.select("id_pedido", "data_processamento", parse_feed_time("data_processamento").alias("processado_em"))


def timed_payments(payments: DataFrame, need_id: bool = True) -> DataFrame:
    """Payments whose processing time parses, with it as ``processado_em``.

    With ``need_id`` rows without an order id are dropped as well.
    """
    df = with_processing_time(payments).where(F.col("processado_em").isNotNull())
    return df.where(F.col("id_pedido").isNotNull()) if need_id else df
