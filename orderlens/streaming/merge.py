"""Upsert arriving order files into a table keyed by order id.

Each batch appends the versions that its files hold to one Parquet table.  A version says when and
in which file it arrived, so the newest one per id is found when the table is read, whatever
order the files came in and however they were spread over batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.versions import ORDER_TABLE_COLUMNS, order_versions
from orderlens.sources.sinks import save_table
from orderlens.streaming.sources import run_to_end


def merge_order_files(orders: DataFrame, target: str, checkpoint: str) -> None:
    """Merge each arriving order file into the table at ``target``.

    A batch costs its own size, not the table's.  The checkpoint keeps files from being merged
    twice, and a batch that is redone after a stop replaces what it had written.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        save_table(order_versions(batch), f"{target}/lote={batch_id}")

    run_to_end(orders.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge))


def read_merged_orders(spark: SparkSession, target: str) -> DataFrame:
    """The merged table: per order id the row of its latest file, with every order column.

    An id with different rows in its latest file is absent.
    """
    versions = spark.read.parquet(target)
    # A file may have come in several batches; together they must agree on one row.
    per_file = versions.groupBy("ID_PEDIDO", "recebido_em", "arquivo").agg(
        F.max("versao").alias("versao"), (F.min("unica") & F.min("versao").eqNullSafe(F.max("versao"))).alias("unica")
    )
    latest = per_file.groupBy("ID_PEDIDO").agg(F.max(F.struct("recebido_em", "arquivo", "unica", "versao")).alias("v"))
    return latest.where("v.unica").select("ID_PEDIDO", "v.versao.*", "v.arquivo", "v.recebido_em").select(*ORDER_TABLE_COLUMNS)
