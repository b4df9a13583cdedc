"""How monthly figures of the declined-legitimate report moved after the month was closed.

An order has two times: the month that it was created in and the moments at which its versions
arrived.  Each version was the current one from its arrival until the next version's.  A month
is closed at one instant, so whether a version counts in the closing view is a comparison of that
instant with the version's interval.  No view of the feeds is ever rebuilt, and all months are
answered by one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.money import order_total
from orderlens.functions.timeutil import utc_month_start
from orderlens.operators.filters import filter_declined_legitimate
from orderlens.operators.versions import order_versions


def month_close(month: Column) -> Column:
    """The UTC instant at which the month starting on the date ``month`` ends."""
    return F.timestamp_seconds(F.unix_date(F.add_months(month, 1)).cast("long") * 86400)


def affected_versions(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Order versions with a legitimate decline that were current at their month's close or are now.

    Columns ``ID_PEDIDO``, ``mes``, ``valor``, ``fechamento`` and ``atual`` (booleans).
    """
    # One row per delivered file at most, however often a file repeats an order.
    arrivals = Window.partitionBy("ID_PEDIDO").orderBy("recebido_em", "arquivo")
    current = (
        order_versions(orders)
        .withColumn("_until", F.lead("recebido_em").over(arrivals))
        .where(F.col("unica"))
        .withColumn("mes", utc_month_start("versao.DATA_CRIACAO"))
        .withColumn("_close", month_close(F.col("mes")))
        .withColumn("atual", F.col("_until").isNull())
        .withColumn("fechamento", (F.col("recebido_em") < F.col("_close")) & (F.col("atual") | (F.col("_until") >= F.col("_close"))))
        .where(F.col("mes").isNotNull() & (F.col("atual") | F.col("fechamento")))
    )
    declined = filter_declined_legitimate(payments).groupBy(F.col("id_pedido").alias("_pid")).agg(F.min("recebido_em").alias("_seen"))
    return current.join(declined, current["ID_PEDIDO"] == declined["_pid"]).select(
        "ID_PEDIDO",
        "mes",
        order_total("versao.VALOR_UNITARIO", "versao.QUANTIDADE").alias("valor"),
        (F.col("fechamento") & (F.col("_seen") < F.col("_close"))).alias("fechamento"),
        "atual",
    )


def monthly_close_restatement(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Affected orders and their value per month, at its close and at present, and the orders that came or went."""
    per_order = affected_versions(orders, payments).groupBy("ID_PEDIDO", "mes").agg(
        F.max("fechamento").alias("_then"),
        F.max("atual").alias("_now"),
        F.max(F.when(F.col("fechamento"), F.col("valor"))).alias("_value_then"),
        F.max(F.when(F.col("atual"), F.col("valor"))).alias("_value_now"),
    )
    value = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    return (
        per_order.where(F.col("_then") | F.col("_now"))
        .groupBy("mes")
        .agg(
            F.count_if("_then").alias("pedidos_fechamento"),
            value("_value_then").alias("valor_fechamento"),
            F.count_if("_now").alias("pedidos_atual"),
            value("_value_now").alias("valor_atual"),
            F.count_if(F.col("_now") & ~F.col("_then")).alias("entraram"),
            F.count_if(F.col("_then") & ~F.col("_now")).alias("sairam"),
        )
    )
