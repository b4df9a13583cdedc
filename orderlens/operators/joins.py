"""Joins between orders and payments on the order id.

Ids compare exactly: case and spaces matter and NULL matches nothing.  Every
matching pair is a row, so repeated rows multiply.  No join strategy is forced:
Spark broadcasts a side only when its estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise sort-merges on the id,
with adaptive execution splitting skewed ids (such as the provider's probe
order, which receives a large share of all attempts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.schemas import ORDER_COLUMNS, PAYMENT_COLUMNS

_PAYMENT_KEY = "_payment_order_id"


def pair_orders_payments(orders: DataFrame, payments: DataFrame, payment_cols: list[str] | None = None) -> DataFrame:
    """Inner equi-join of order rows and payment rows on the order id.

    Keeps every order column; payment columns listed in ``payment_cols``
    (default: the payment fields except the id) are added.  The payment id is
    carried as ``_payment_order_id`` so that it cannot clash with ``ID_PEDIDO``
    under Spark's case-insensitive name resolution.
    """
    cols = payment_cols if payment_cols is not None else [c for c in PAYMENT_COLUMNS if c != "id_pedido"]
    p = payments.select(F.col("id_pedido").alias(_PAYMENT_KEY), *cols)
    return orders.join(p, orders["ID_PEDIDO"] == p[_PAYMENT_KEY], "inner")


def join_orders_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Every (order row, payment row) pair with the same id, lineage dropped."""
    pairs = pair_orders_payments(orders.select(*ORDER_COLUMNS), payments)
    return pairs.select(
        *ORDER_COLUMNS,
        F.col(_PAYMENT_KEY).alias("id_pedido"),
        *[c for c in PAYMENT_COLUMNS if c != "id_pedido"],
    )


def orders_without_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Order rows whose id matches no payment id exactly (left anti-join)."""
    ids = payments.select(F.col("id_pedido").alias(_PAYMENT_KEY)).where(F.col(_PAYMENT_KEY).isNotNull())
    # One row per id, so that an id with very many attempts is no burden to the join.
    ids = ids.distinct()
    return orders.join(ids, orders["ID_PEDIDO"] == ids[_PAYMENT_KEY], "left_anti")


def payments_without_orders(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payment rows with a non-NULL id that matches no order id exactly."""
    ids = orders.select(F.col("ID_PEDIDO").alias("_order_id")).where(F.col("_order_id").isNotNull())
    return payments.where(F.col("id_pedido").isNotNull()).join(
        ids, payments["id_pedido"] == ids["_order_id"], "left_anti"
    )
