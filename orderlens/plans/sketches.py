"""Approximate answers with bounded error, cheap over the whole history.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles the
Greenwald-Khanna summary behind ``percentile_approx``; both are mergeable
partial aggregates, so each task ships a fixed-size sketch instead of values.
Group sets and group sizes stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import order_total
from orderlens.functions.predicates import is_approved
from orderlens.functions.timeutil import utc_date
from orderlens.operators.columns import timed_payments

# Relative standard deviation of the HLL++ sketches: 1% keeps estimates well
# inside a 5% error band.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_customers_by_state(orders: DataFrame) -> DataFrame:
    """Per state spelling: estimated distinct customers (0 when none is known)."""
    return orders.groupBy("UF").agg(
        F.approx_count_distinct("ID_CLIENTE", DISTINCT_RSD).alias("clientes")
    )


def approx_daily_paid_orders(payments: DataFrame) -> DataFrame:
    """Per UTC processing day: estimated distinct order ids with an approved attempt."""
    t = timed_payments(payments).where(is_approved())
    return t.groupBy(utc_date("processado_em").alias("dia")).agg(
        F.approx_count_distinct("id_pedido", DISTINCT_RSD).alias("pedidos")
    )


def approx_fraud_score_quantiles(payments: DataFrame) -> DataFrame:
    """Per method spelling: rows with a score and approximate p50, p90, p99."""
    score = F.col("avaliacao_fraude.score")
    q = F.percentile_approx(score, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    g = payments.where(score.isNotNull()).groupBy("forma_pagamento").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return g.select(
        "forma_pagamento",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_median_order_total_by_state(current: DataFrame) -> DataFrame:
    """Per state spelling: current orders with a total and their approximate median total."""
    t = current.select("UF", order_total().alias("_total")).where(F.col("_total").isNotNull())
    return t.groupBy("UF").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_total", 0.5, QUANTILE_ACCURACY).alias("mediana"),
    )


def approx_top_products(rows: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` products by report rows (rows must carry ``PRODUTO``).

    Counting per product is a map-side combined aggregation whose result has
    one row per product; the top-k is then a bounded ``TakeOrderedAndProject``.
    The counts are exact, which is within any heavy-hitter error bound.
    """
    counts = rows.groupBy("PRODUTO").agg(F.count(F.lit(1)).alias("linhas"))
    return counts.orderBy(F.col("linhas").desc(), F.col("PRODUTO").asc_nulls_first()).limit(top)
