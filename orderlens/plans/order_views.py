"""Order-level reconciliation and customer views.

Most questions here are asked of *current* orders -- one version per id from
the latest delivered file (:func:`orderlens.operators.versions.current_orders`)
-- joined to per-id payment facts.  Payment facts are aggregated to one row
per id *before* the join, so the join never multiplies rows and a hot id
arrives as a single pre-combined row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import order_total
from orderlens.functions.predicates import is_approved, is_declined, is_declined_legitimate
from orderlens.functions.timeutil import in_utc_year, parse_feed_time, seconds_between
from orderlens.operators.filters import DEFAULT_YEAR
from orderlens.operators.joins import orders_without_payments, payments_without_orders
from orderlens.operators.sequence import day_bucket, ordered_scan

MISMATCH_TOLERANCE = 0.01


def _flag(c):
    return F.coalesce(c, F.lit(False))


def payment_facts(payments: DataFrame) -> DataFrame:
    """Per non-NULL payment id: approvals, declined-legitimate attempts, attempts."""
    return (
        payments.where(F.col("id_pedido").isNotNull())
        .groupBy("id_pedido")
        .agg(
            F.count_if(_flag(is_approved())).alias("_aprovadas"),
            F.count_if(_flag(is_declined_legitimate())).alias("_recusas_legitimas"),
            F.count(F.lit(1)).alias("_tentativas"),
            F.sum(F.when(_flag(is_approved()), F.col("valor_pagamento"))).alias("_valor_aprovado"),
        )
    )


def _with_facts(current: DataFrame, payments: DataFrame, how: str = "left") -> DataFrame:
    # The payment key is renamed: Spark resolves names case-insensitively, so
    # ``id_pedido`` and ``ID_PEDIDO`` would clash after the join.
    facts = payment_facts(payments).withColumnRenamed("id_pedido", "_fid")
    return current.join(facts, current["ID_PEDIDO"] == facts["_fid"], how).drop("_fid")


def unpaid_orders(current: DataFrame, payments: DataFrame) -> DataFrame:
    """Current orders whose id matches no payment id exactly."""
    return orders_without_payments(current, payments)


def orphan_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payment rows whose non-NULL id matches no delivered order id exactly."""
    return payments_without_orders(payments, orders)


def lost_sales_by_state(current: DataFrame, payments: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per state: orders of ``year`` with a legitimate decline and no approval, and their value."""
    o = current.where(in_utc_year("DATA_CRIACAO", year))
    lost = _with_facts(o, payments, "inner").where((F.col("_recusas_legitimas") > 0) & (F.col("_aprovadas") == 0))
    return lost.groupBy("UF").agg(F.count(F.lit(1)).alias("pedidos"), F.sum(order_total()).alias("valor"))


def approved_amount_mismatch(current: DataFrame, payments: DataFrame, tolerance: float = MISMATCH_TOLERANCE) -> DataFrame:
    """Current orders whose approved amount differs from the order total by > ``tolerance``."""
    o = current.select("ID_PEDIDO", order_total().alias("valor_total")).where(F.col("valor_total").isNotNull())
    j = _with_facts(o, payments, "inner").where(F.col("_aprovadas") > 0)
    aprovado = F.coalesce(F.col("_valor_aprovado"), F.lit(0.0))
    return (
        j.select("ID_PEDIDO", "valor_total", aprovado.alias("aprovado"))
        .withColumn("diferenca", F.col("aprovado") - F.col("valor_total"))
        .where(F.abs(F.col("diferenca")) > tolerance)
    )


def decline_rate_by_state(current: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order state: attempts with a known status, declines and decline rate.

    Attempts are pre-aggregated per id (attempts, declines) before joining the
    current orders, so the join carries one row per id.
    """
    per_id = (
        payments.where(F.col("status").isNotNull() & F.col("id_pedido").isNotNull())
        .groupBy(F.col("id_pedido").alias("_pid"))
        .agg(F.count(F.lit(1)).alias("_n"), F.count_if(is_declined()).alias("_d"))
    )
    j = current.select("ID_PEDIDO", "UF").join(per_id, F.col("ID_PEDIDO") == F.col("_pid"))
    g = j.groupBy("UF").agg(F.sum("_n").alias("tentativas"), F.sum("_d").alias("recusadas"))
    return g.withColumn("taxa_recusa", F.col("recusadas") / F.col("tentativas"))


def customer_payment_summary(current: DataFrame, payments: DataFrame) -> DataFrame:
    """Per customer: orders, spend, paid orders, legitimate declines, first order."""
    o = current.where(F.col("ID_CLIENTE").isNotNull())
    j = _with_facts(o, payments, "left")
    return j.groupBy("ID_CLIENTE").agg(
        F.count(F.lit(1)).alias("pedidos"),
        F.sum(order_total()).alias("valor"),
        F.count_if(F.coalesce(F.col("_aprovadas"), F.lit(0)) > 0).alias("pagos"),
        F.coalesce(F.sum("_recusas_legitimas"), F.lit(0)).cast("long").alias("recusas_legitimas"),
        F.min("DATA_CRIACAO").alias("primeiro_pedido"),
    )


def customer_order_sequence(current: DataFrame, payments: DataFrame) -> DataFrame:
    """Number each customer's orders in time and flag orders after a legitimate decline.

    ``numero`` counts the customer's orders by (creation time, id);
    ``dias_desde_anterior`` is whole days since the previous order.  The
    numbering uses a bucketed scan, so a guest-checkout account holding a
    large share of orders is processed a day at a time.
    """
    o = current.where(F.col("ID_CLIENTE").isNotNull() & F.col("DATA_CRIACAO").isNotNull()).select(
        "ID_PEDIDO", "ID_CLIENTE", "DATA_CRIACAO"
    )
    declined = (
        payments.where(_flag(is_declined_legitimate()) & F.col("id_pedido").isNotNull())
        .select(F.col("id_pedido").alias("_did"))
        .distinct()
    )
    flagged = o.join(declined, o["ID_PEDIDO"] == declined["_did"], "left").select(
        "ID_PEDIDO", "ID_CLIENTE", "DATA_CRIACAO", F.col("_did").isNotNull().alias("recusa_legitima")
    )
    seq = ordered_scan(
        flagged,
        ["ID_CLIENTE"],
        ["DATA_CRIACAO", "ID_PEDIDO"],
        day_bucket("DATA_CRIACAO"),
        carry=["DATA_CRIACAO"],
    )
    days = F.floor(seconds_between("_prev_DATA_CRIACAO", "DATA_CRIACAO") / 86400).cast("int")
    return seq.select(
        "ID_PEDIDO",
        "ID_CLIENTE",
        "DATA_CRIACAO",
        F.col("_pos").cast("int").alias("numero"),
        "recusa_legitima",
        days.alias("dias_desde_anterior"),
    )


def payments_before_order(current: DataFrame, payments: DataFrame) -> DataFrame:
    """Attempts processed before their (current) order was created."""
    t = payments.select("id_pedido", "data_processamento", parse_feed_time("data_processamento").alias("processado_em")).where(
        F.col("processado_em").isNotNull()
    )
    o = current.select(F.col("ID_PEDIDO").alias("_oid"), "DATA_CRIACAO").where(F.col("DATA_CRIACAO").isNotNull())
    j = t.join(o, t["id_pedido"] == o["_oid"]).where(F.col("DATA_CRIACAO") > F.col("processado_em"))
    return j.select(
        "id_pedido",
        "data_processamento",
        "processado_em",
        "DATA_CRIACAO",
        seconds_between("processado_em", "DATA_CRIACAO").alias("antecedencia_s"),
    )


def payment_delays(current: DataFrame, payments: DataFrame) -> DataFrame:
    """Attempts paired with their current order: method and delay in seconds."""
    t = payments.select("id_pedido", "forma_pagamento", parse_feed_time("data_processamento").alias("processado_em")).where(
        F.col("processado_em").isNotNull()
    )
    o = current.select(F.col("ID_PEDIDO").alias("_oid"), "DATA_CRIACAO").where(F.col("DATA_CRIACAO").isNotNull())
    j = t.join(o, t["id_pedido"] == o["_oid"])
    return j.select("forma_pagamento", seconds_between("DATA_CRIACAO", "processado_em").alias("atraso"))
