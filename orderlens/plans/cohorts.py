"""Do new customers come back, and does the fate of their first order matter?

Customers are grouped by the month of their first order and by how its payment ended, and followed
through the months after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.timeutil import utc_month_start
from orderlens.plans.order_views import payment_facts


def customer_months(current: DataFrame) -> DataFrame:
    """Per customer: their first order (``_id``), its month ``coorte`` and every month with an order (``_months``).

    Months are collected, not orders: an account with very many orders has no more of them than others.
    """
    known = current.where(F.col("ID_CLIENTE").isNotNull() & F.col("DATA_CRIACAO").isNotNull())
    per_customer = known.groupBy("ID_CLIENTE").agg(
        F.min(F.struct("DATA_CRIACAO", "ID_PEDIDO")).alias("_first"), F.collect_set(utc_month_start("DATA_CRIACAO")).alias("_months")
    )
    return per_customer.select("ID_CLIENTE", F.col("_first.ID_PEDIDO").alias("_id"), utc_month_start("_first.DATA_CRIACAO").alias("coorte"), "_months")


def retention_after_decline(current: DataFrame, payments: DataFrame) -> DataFrame:
    """Share of each cohort's customers that order again, by month and by how the first order ended.

    ``inicio`` is ``pago`` when a payment of the first order was approved, else ``recusado`` when one was
    declined although legitimate, else ``outro``.
    """
    facts = payment_facts(payments).select(F.col("id_pedido").alias("_pid"), "_aprovadas", "_recusas_legitimas")
    customers = customer_months(current)
    start = F.when(F.col("_aprovadas") > 0, "pago").when(F.col("_recusas_legitimas") > 0, "recusado").otherwise("outro")
    active = customers.join(facts, customers["_id"] == facts["_pid"], "left").select("coorte", start.alias("inicio"), F.explode("_months").alias("_month"))
    months = (F.year("_month") - F.year("coorte")) * 12 + F.month("_month") - F.month("coorte")
    counts = active.groupBy("coorte", "inicio", months.cast("int").alias("mes")).agg(F.count(F.lit(1)).alias("clientes"))
    # Every customer is active in the cohort's own month, so that month's count is the whole cohort.
    # A partition has one row per month.
    whole = F.max(F.when(F.col("mes") == 0, F.col("clientes"))).over(Window.partitionBy("coorte", "inicio"))
    return counts.withColumn("total", whole).withColumn("taxa", F.col("clientes") / F.col("total"))
