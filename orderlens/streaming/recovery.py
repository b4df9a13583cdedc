"""Buyers to win back: orders legitimately declined and still not approved a day later.

Spark's aggregation state keeps two times per order, the first legitimate decline and the first
approval.  Both only ever move back, so late, repeated and reordered deliveries all lead to the same
list.  Each batch appends the orders that it changed, and then the list is written anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.money import order_total
from orderlens.functions.predicates import is_approved, is_declined_legitimate
from orderlens.functions.timeutil import parse_feed_time
from orderlens.operators.versions import current_orders
from orderlens.sources.sinks import save_table
from orderlens.streaming.sources import run_to_end

PATIENCE_HOURS = 24


def attempt_times(payments: DataFrame) -> DataFrame:
    """Per id: the first legitimate decline, the first approval and the latest arrival of any row."""
    t = parse_feed_time("data_processamento")
    return payments.groupBy("id_pedido").agg(
        F.min(F.when(is_declined_legitimate(), t)).alias("recusa"),
        F.min(F.when(is_approved(), t)).alias("aprovado_em"),
        F.max("recebido_em").alias("recebido_em"),
    )


def contacts(times: DataFrame, orders: DataFrame) -> DataFrame:
    """The contact list for :func:`attempt_times`, of which an id may have several rows.

    The clock is the latest arrival: an order is listed once its day of patience ended by then.
    """
    per_id = times.groupBy("id_pedido").agg(F.min("recusa").alias("recusa"), F.min("aprovado_em").alias("aprovado_em"))
    # In microseconds, so that no time zone takes part.
    clock = times.agg(F.max(F.unix_micros("recebido_em"))).first()[0] or 0
    until = F.unix_micros("recusa") + PATIENCE_HOURS * 3_600_000_000
    waiting = per_id.where(
        F.col("id_pedido").isNotNull() & (until <= clock) & F.coalesce(F.unix_micros("aprovado_em") > until, F.lit(True))
    )
    # Only the versions of listed orders are resolved.
    listed = waiting.select(F.col("id_pedido").alias("_id"))
    current = current_orders(orders.join(listed, orders["ID_PEDIDO"] == listed["_id"], "left_semi"))
    buyers = current.where(F.col("ID_CLIENTE").isNotNull()).select(
        F.col("ID_PEDIDO").alias("_oid"), "ID_CLIENTE", order_total().alias("valor_total")
    )
    return waiting.join(buyers, waiting["id_pedido"] == buyers["_oid"]).select(
        "id_pedido", "ID_CLIENTE", "valor_total", "recusa", "aprovado_em"
    )


def keep_contacts(spark: SparkSession, payments: DataFrame, orders: DataFrame, table_path: str, changes_path: str, checkpoint: str) -> None:
    """Keep the contact list at ``table_path`` current as payment files arrive.

    ``changes_path`` holds the changed orders of each batch.  A batch that is redone after a stop
    replaces its own folder there, so a restart changes nothing.
    """

    def publish(changed: DataFrame, batch_id: int) -> None:
        save_table(changed, f"{changes_path}/lote={batch_id}")
        times = spark.read.schema(changed.schema).parquet(changes_path)
        save_table(contacts(times, orders), table_path)

    run_to_end(attempt_times(payments).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish))
