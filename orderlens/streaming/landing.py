"""Land arriving order files into a Parquet table by appending."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlens.streaming.sources import run_to_end


def append_deliveries(stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Append every arriving file's rows to the Parquet table at ``table_path``.

    Spark's file sink commits each micro-batch in its ``_spark_metadata`` log
    and the checkpoint records which files were read.  After a stop -- also in
    the middle of a batch -- a restart redoes the unfinished batch, and files
    of an uncommitted batch are never visible to readers of the table, so each
    delivered row lands exactly once.
    """
    writer = stream.writeStream.format("parquet").option("path", table_path).option(
        "checkpointLocation", checkpoint
    ).outputMode("append")
    run_to_end(writer)
