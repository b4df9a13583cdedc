"""Streaming reads of feed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

def file_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files under ``path`` (a folder or a glob), oldest first.

    By default a micro-batch takes every file that is there.  The event-time jobs
    need each delivery whole in one batch and batches in order of arrival, which a
    table written in many files does not give when a backlog is cut by number of
    files.  Set ``files_per_trigger`` only where each file is a delivery of its own.
    """
    reader = spark.readStream.format(fmt).schema(schema).option("latestFirst", "false")
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(path)


def run_to_end(writer) -> None:
    """Start a stream writer with an available-now trigger and wait for it.

    ``availableNow`` processes every file present at start and then stops; run it again later to pick up new files.
    """
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
