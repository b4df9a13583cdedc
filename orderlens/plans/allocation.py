"""Approved payments that fit no order, and the open order that each was probably for.

An order is a candidate when its total is the amount paid and the payment came within three days.  Both
sides are cut into cells of a cent and a day: an order lies in one cell and a payment looks into
the few around its own, so the join is on equal cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.codes import clean_code
from orderlens.functions.money import order_total
from orderlens.functions.predicates import is_approved
from orderlens.functions.timeutil import parse_feed_time
from orderlens.operators.sequence import day_bucket
from orderlens.operators.versions import current_orders, dedupe_payments
from orderlens.sources.schemas import PAYMENT_IDENTITY

SAME_AMOUNT = 0.005
DAYS = 3


def _cents(amount: str):
    return F.floor(F.col(amount) * 100)


def open_orders(orders: DataFrame, approved: DataFrame) -> DataFrame:
    """Resolved orders without an approved payment: ``_order``, ``_total``, ``_created``."""
    paid = approved.select(F.col("id_pedido").alias("_paid")).distinct()
    current = current_orders(orders)
    return current.join(paid, current["ID_PEDIDO"] == paid["_paid"], "left_anti").select(
        F.col("ID_PEDIDO").alias("_order"), order_total().alias("_total"), F.col("DATA_CRIACAO").alias("_created")
    )


def unallocated_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Every approved payment without an order, its number of candidates and the order to suggest.

    An order is suggested only when the payment has no other candidate and the order no other such payment.
    """
    orders = orders.withColumn("ID_PEDIDO", clean_code("ID_PEDIDO")).withColumn("UF", clean_code("UF"))
    approved = dedupe_payments(payments.withColumn("id_pedido", clean_code("id_pedido"))).where(is_approved())
    known = orders.select(F.col("ID_PEDIDO").alias("_known")).distinct()
    lost = approved.join(known, approved["id_pedido"] == known["_known"], "left_anti").select(
        F.struct(*PAYMENT_IDENTITY).alias("_payment"), "valor_pagamento", parse_feed_time("data_processamento").alias("_at")
    )
    lost = lost.where((F.col("valor_pagamento") > 0) & F.col("_at").isNotNull())
    cells = lost.withColumn("_cent", F.explode(F.sequence(_cents("valor_pagamento") - 1, _cents("valor_pagamento") + 1)))
    cells = cells.withColumn("_day", F.explode(F.sequence(day_bucket("_at") - DAYS, day_bucket("_at"))))
    free = open_orders(orders, approved).withColumn("_cent", _cents("_total")).withColumn("_day", day_bucket("_created"))
    waited = F.unix_micros("_at") - F.unix_micros("_created")
    fits = (F.abs(F.col("_total") - F.col("valor_pagamento")) < SAME_AMOUNT) & waited.between(0, DAYS * 86_400_000_000)
    pairs = cells.join(free, ["_cent", "_day"]).where(fits).select("_payment", "_order")
    wanted_once = pairs.groupBy("_order").agg(F.count(F.lit(1)).alias("_payments")).where("_payments = 1").select(F.col("_order").alias("_once"))
    # Payments without a candidate take part with no order.
    found = pairs.unionByName(lost.select("_payment", F.lit(None).cast("string").alias("_order")))
    counted = found.groupBy("_payment").agg(F.count("_order").alias("candidatos"), F.min("_order").alias("_only"))
    single = F.when(F.col("candidatos") == 1, F.col("_only"))
    return counted.withColumn("_only", single).join(wanted_once, F.col("_only") == F.col("_once"), "left").select(
        "_payment.id_pedido", "_payment.forma_pagamento", "_payment.valor_pagamento", "_payment.data_processamento", "candidatos", F.col("_once").alias("pedido_sugerido")
    )
