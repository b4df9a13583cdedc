"""Order stream joined with the payment stream within a time bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import order_total
from orderlens.functions.predicates import is_declined_legitimate
from orderlens.functions.timeutil import in_utc_year, parse_feed_time
from orderlens.operators.filters import DEFAULT_YEAR
from orderlens.streaming.sources import run_to_end

# A payment is matched to an order created at most this long before it was
# processed, or this long after it (clock skew); both streams keep join state
# for as long as these bounds plus the watermark delay.  The delay covers files
# that arrive weeks after the events in them.
PAY_AFTER = "30 days"
PAY_BEFORE = "1 day"
WATERMARK_DELAY = "45 days"


def declined_legit_stream_join(
    orders: DataFrame,
    payments: DataFrame,
    year: int = DEFAULT_YEAR,
    pay_after: str = PAY_AFTER,
    pay_before: str = PAY_BEFORE,
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Report rows from two streams: orders of ``year`` x declined-legitimate payments.

    Both sides carry event-time watermarks (order creation, payment
    processing) and the join condition bounds the processing time around the
    creation time, so Spark can drop join state that can no longer match.
    """
    o = (
        orders.where(in_utc_year("DATA_CRIACAO", year))
        .select(
            F.col("ID_PEDIDO").alias("_oid"),
            F.col("UF").alias("estado"),
            order_total().alias("valor_total"),
            F.col("DATA_CRIACAO").alias("data_pedido"),
        )
        .withWatermark("data_pedido", delay)
    )
    p = (
        payments.where(is_declined_legitimate())
        .select(
            F.col("id_pedido").alias("_pid"),
            "forma_pagamento",
            parse_feed_time("data_processamento").alias("_processed"),
        )
        .where(F.col("_processed").isNotNull())
        .withWatermark("_processed", delay)
    )
    cond = (
        (F.col("_oid") == F.col("_pid"))
        & (F.col("_processed") >= F.col("data_pedido") - F.expr(f"INTERVAL {pay_before}"))
        & (F.col("_processed") <= F.col("data_pedido") + F.expr(f"INTERVAL {pay_after}"))
    )
    j = o.join(p, cond, "inner")
    return j.select(F.col("_oid").alias("id_pedido"), "estado", "forma_pagamento", "valor_total", "data_pedido")


def append_stream_join(orders: DataFrame, payments: DataFrame, table_path: str, checkpoint: str, year: int = DEFAULT_YEAR) -> None:
    """Run :func:`declined_legit_stream_join` into a Parquet table with a checkpoint."""
    rows = declined_legit_stream_join(orders, payments, year)
    writer = rows.writeStream.format("parquet").option("path", table_path).option(
        "checkpointLocation", checkpoint
    ).outputMode("append")
    run_to_end(writer)
