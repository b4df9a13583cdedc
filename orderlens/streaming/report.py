"""The declined-legitimate report, kept current as payment files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.filters import DEFAULT_YEAR
from orderlens.plans.report import declined_legit_rows
from orderlens.streaming.sources import run_to_end


def report_row_stream(payments: DataFrame, orders: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Report rows of each arriving payment, joined to the static order table.

    A stream-static inner join: each micro-batch's declined-legitimate
    payments are matched against all order rows of ``year``.
    """
    return declined_legit_rows(orders, payments, year)


def append_report_rows(
    payments: DataFrame, orders: DataFrame, table_path: str, checkpoint: str, year: int = DEFAULT_YEAR
) -> None:
    """Append the report rows of arriving payment files to a Parquet table.

    The checkpoint records processed files; on restart processed files are
    skipped and a partially written batch is redone, and the sink's commit log
    hides its partial files, so each pair lands once.
    """
    rows = report_row_stream(payments, orders, year)
    writer = rows.writeStream.format("parquet").option("path", table_path).option(
        "checkpointLocation", checkpoint
    ).outputMode("append")
    run_to_end(writer)


def state_totals(
    spark: SparkSession,
    payments: DataFrame,
    orders: DataFrame,
    table_path: str,
    checkpoint: str,
    year: int = DEFAULT_YEAR,
) -> None:
    """Keep per-state report totals current; rewrite the totals table per batch.

    Two stateful steps share one query: ``dropDuplicates`` on (state, order id)
    lets through the first report row of each pair -- its state store is
    probed per key, so a batch costs its own size -- and a streaming
    aggregation per state adds up rows and money over all report rows and
    distinct orders over those first rows.  The aggregation's state is one row
    per state; after every batch the table at ``table_path`` is replaced by
    it.  Distinct order counts are exact.
    """
    rows = report_row_stream(payments, orders, year)
    every = rows.select("estado", F.lit(1).alias("_row"), F.lit(0).alias("_first"), "valor_total")
    firsts = rows.dropDuplicates(["estado", "id_pedido"]).select(
        "estado", F.lit(0).alias("_row"), F.lit(1).alias("_first"), F.lit(None).cast("double").alias("valor_total")
    )
    totals = every.unionByName(firsts).groupBy("estado").agg(
        F.sum("_row").alias("linhas"), F.sum("_first").alias("pedidos"), F.sum("valor_total").alias("valor")
    )

    def rewrite(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(rewrite)
    run_to_end(writer)
