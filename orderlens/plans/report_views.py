"""Summaries of the declined-legitimate report.

All take the report's rows (:func:`orderlens.plans.report.declined_legit_rows`)
and aggregate them.  Distinct order counts use Spark's two-level distinct
aggregation (group by key and id, then by key), which combines map-side, so a
hot id or a hot state never sits whole in one task.  Sums skip NULL totals and
are NULL only when every total of a group is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.money import order_total
from orderlens.functions.predicates import is_declined_legitimate
from orderlens.functions.timeutil import utc_month_start, utc_year
from orderlens.operators.joins import pair_orders_payments


def _sizes(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("linhas"),
        F.countDistinct("id_pedido").alias("pedidos"),
        F.sum("valor_total").alias("valor"),
    )


def declined_legit_by_state(rows: DataFrame) -> DataFrame:
    """Per state as stored: report rows, distinct orders and money at stake."""
    return _sizes(rows, ["estado"]).select("estado", "linhas", "pedidos", "valor")


def declined_legit_by_method(rows: DataFrame) -> DataFrame:
    """Per payment method spelling: report rows, distinct orders and money."""
    return _sizes(rows, ["forma_pagamento"]).select("forma_pagamento", "linhas", "pedidos", "valor")


def declined_legit_by_month(rows: DataFrame) -> DataFrame:
    """Per UTC month of order creation (``mes``, first day): rows, orders, money."""
    return _sizes(rows.withColumn("mes", utc_month_start("data_pedido")), ["mes"]).select(
        "mes", "linhas", "pedidos", "valor"
    )


def with_order_fields(orders: DataFrame, payments: DataFrame, fields: list[str]) -> DataFrame:
    """Report rows that also carry order fields such as product or customer.

    ``orders`` are the order rows of the report's year (already filtered);
    each pairs with every declined-legitimate payment of the same id.
    """
    o = orders.select(
        "ID_PEDIDO", "UF", "DATA_CRIACAO", order_total().alias("valor_total"), *fields
    )
    pairs = pair_orders_payments(o, payments.where(is_declined_legitimate()), ["forma_pagamento"])
    return pairs.select(
        F.col("ID_PEDIDO").alias("id_pedido"),
        F.col("UF").alias("estado"),
        "forma_pagamento",
        "valor_total",
        F.col("DATA_CRIACAO").alias("data_pedido"),
        *fields,
    )


def declined_legit_by_product(rows: DataFrame) -> DataFrame:
    """Per product as stored (rows must carry ``PRODUTO``): rows, orders, money."""
    return _sizes(rows, ["PRODUTO"]).select("PRODUTO", "linhas", "pedidos", "valor")


def top_customers_declined_legit(rows: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` customers by distinct orders in the report (ties by id).

    Rows must carry ``ID_CLIENTE``.  The ranking window runs over one row per
    customer after aggregation, and ``limit`` keeps only the top ranks, which
    Spark plans as a bounded top-k per partition.
    """
    per = (
        rows.where(F.col("ID_CLIENTE").isNotNull())
        .groupBy("ID_CLIENTE")
        .agg(F.countDistinct("id_pedido").alias("pedidos"), F.count(F.lit(1)).alias("linhas"))
    )
    best = per.orderBy(F.col("pedidos").desc(), F.col("ID_CLIENTE").asc()).limit(top)
    w = Window.orderBy(F.col("pedidos").desc(), F.col("ID_CLIENTE").asc())
    return best.select(
        F.row_number().over(w).cast("int").alias("posicao"), "ID_CLIENTE", "pedidos", "linhas"
    )


def declined_legit_state_method_cube(rows: DataFrame) -> DataFrame:
    """Report rows at every level of (state, method), totals included.

    ``nivel`` 0 = (state, method), 1 = state, 2 = method, 3 = grand total; a
    column not grouped is NULL, while a NULL inside a grouped column is a real
    group (``grouping_id`` tells them apart).
    """
    measures = [F.count(F.lit(1)).alias("linhas"), F.sum("valor_total").alias("valor")]
    # grouping_id sets bit 1 when estado is rolled up and bit 0 when the method is,
    # which is exactly the level numbering.
    levels = (
        rows.cube("estado", "forma_pagamento")
        .agg(F.grouping_id("estado", "forma_pagamento").cast("int").alias("nivel"), *measures)
        .select("estado", "forma_pagamento", "nivel", "linhas", "valor")
        .where("nivel < 3")
    )
    # An aggregate without groups has a row even when there is nothing to count.
    total = rows.agg(*measures).select(
        F.lit(None).cast("string").alias("estado"), F.lit(None).cast("string").alias("forma_pagamento"), F.lit(3).alias("nivel"), "linhas", "valor"
    )
    return levels.unionByName(total)


def declined_legit_orders(rows: DataFrame) -> DataFrame:
    """One row per affected order version: attempts and the methods used.

    Rows equal in id, state, total and order time collapse (NULL equal to
    NULL); ``metodos`` lists the distinct non-NULL methods in binary order.
    """
    return rows.groupBy("id_pedido", "estado", "valor_total", "data_pedido").agg(
        F.count(F.lit(1)).alias("tentativas"),
        F.array_sort(F.collect_set("forma_pagamento")).alias("metodos"),
    )


def declined_legit_report_all_years(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Report counts for every UTC order year at once: ``ano``, rows, orders, money."""
    o = orders.where(F.col("DATA_CRIACAO").isNotNull()).select(
        "ID_PEDIDO", utc_year("DATA_CRIACAO").alias("ano"), order_total().alias("valor_total")
    )
    pairs = pair_orders_payments(o, payments.where(is_declined_legitimate()), [])
    return pairs.groupBy("ano").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.countDistinct("ID_PEDIDO").alias("pedidos"),
        F.sum("valor_total").alias("valor"),
    )
