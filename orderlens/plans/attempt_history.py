"""What was known about an order, its customer and its payment method just before each attempt.

Models that predict an attempt's outcome train on these columns.  Each looks only at attempts processed
strictly earlier, so a later attempt never changes an earlier row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.timeutil import parse_feed_time
from orderlens.operators.lookback import frequent, running_before
from orderlens.operators.versions import current_orders, dedupe_payments
from orderlens.sources.schemas import PAYMENT_IDENTITY
from orderlens.sources.sinks import save_table

CUSTOMER_DAYS = 30
METHOD_DAYS = 1


def attempts_with_customer(customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Every distinct attempt with an id and a processing time (``_at``, epoch seconds), and its ``_customer``.

    ``customers`` has one row per order id ``_order``.
    """
    attempts = dedupe_payments(payments).select(*PAYMENT_IDENTITY, F.unix_seconds(parse_feed_time("data_processamento")).alias("_at"))
    attempts = attempts.where(F.col("id_pedido").isNotNull() & F.col("_at").isNotNull())
    return attempts.join(customers, attempts["id_pedido"] == customers["_order"], "left").drop("_order")


def attempt_history_features(orders: DataFrame, payments: DataFrame, folder: str) -> DataFrame:
    """Every distinct payment attempt with an id and a processing time, and the history known before it.

    Counts for the order reach back without limit, for the customer 30 days, and the method's approval rate 24
    hours.  The customer's are NULL when the order or its customer is unknown, the rate when there is
    nothing to take it from.  Orders and attempts are resolved once and written to the new folder
    ``folder``, since each kind of history reads them.
    """
    read = payments.sparkSession.read
    # Read back, the orders' customers join by broadcast when few, else by a shuffle in which Spark can split a hot order.
    save_table(current_orders(orders).select(F.col("ID_PEDIDO").alias("_order"), F.col("ID_CLIENTE").alias("_customer")), f"{folder}/customers", "error")
    save_table(attempts_with_customer(read.parquet(f"{folder}/customers"), payments), f"{folder}/attempts", "error")
    one, declined = F.lit(1).cast("long"), F.when(~F.col("status"), 1).otherwise(0).cast("long")
    of_order, of_customer, of_method = ["tentativas", "recusas"], ["cliente_tentativas_30d", "cliente_recusas_30d"], ["_judged", "_approved"]
    attempts = read.parquet(f"{folder}/attempts").select(
        "*",
        F.struct("forma_pagamento").alias("_method"),
        *[c.alias(name) for names in (of_order, of_customer) for name, c in zip(names, (one, declined))],
        F.col("status").isNotNull().cast("long").alias("_judged"),
        F.coalesce(F.col("status").cast("long"), F.lit(0)).alias("_approved"),
    )

    full = running_before(attempts, attempts, "id_pedido", "_at", of_order, spread=frequent(attempts, "id_pedido"), latest="_latest")
    full = running_before(full, attempts, "_customer", "_at", of_customer, CUSTOMER_DAYS, frequent(attempts, "_customer"))
    full = running_before(full, attempts, "_method", "_at", of_method, METHOD_DAYS)
    return full.select(
        *PAYMENT_IDENTITY,
        *of_order,
        ((F.col("_at") - F.col("_latest")) / 3600).alias("horas_desde_ultima"),
        *[F.when(F.col("_customer").isNotNull(), F.col(c)).alias(c) for c in of_customer],
        F.when(F.col("_judged") > 0, F.col("_approved") / F.col("_judged")).alias("metodo_aprovacao_24h"),
    )
