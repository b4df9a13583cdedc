"""Event-time processing of the payment stream with per-delivery watermarks.

Event time is the parsed processing time.  The watermark of a delivery (all rows with one
``recebido_em``) is the greatest event time of all earlier deliveries minus the allowed lateness.
That is Spark's own rule when each micro-batch is one delivery.  Here it holds however
deliveries fall into micro-batches, also when a batch has many or a delivery is split over
several.

Each batch appends what it learnt to plain Parquet tables: the greatest event time of its
deliveries, and its counts or rows.  Watermarks and totals are aggregated from these when needed.  A
batch that is redone after a stop replaces its own part of every table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.predicates import is_declined
from orderlens.functions.timeutil import parse_feed_time
from orderlens.sources.schemas import PAYMENT_IDENTITY
from orderlens.sources.sinks import save_table
from orderlens.streaming.sources import run_to_end

WINDOW_SECONDS = 600
COUNT_LATENESS_SECONDS = 3600
DEDUPE_LATENESS_SECONDS = 24 * 3600


def _timed(batch: DataFrame) -> DataFrame:
    """Rows with an event time, as ``processado_em``."""
    return batch.withColumn("processado_em", parse_feed_time("data_processamento")).where(F.col("processado_em").isNotNull())


def _record_deliveries(batch: DataFrame, marks_path: str, batch_id: int) -> None:
    """Append each delivery's greatest event time, in microseconds."""
    latest = F.max(F.unix_micros(parse_feed_time("data_processamento")))
    save_table(batch.groupBy("recebido_em").agg(latest.alias("ultimo")), f"{marks_path}/lote={batch_id}")


def delivery_watermarks(spark: SparkSession, marks_path: str, lateness_seconds: int) -> DataFrame:
    """``_entrega`` (arrival) and ``marca_d_agua`` of every delivery so far; NULL for the first.

    The window has one row per delivery, never per payment.
    """
    per_delivery = spark.read.parquet(marks_path).groupBy("recebido_em").agg(F.max("ultimo").alias("ultimo"))
    before = F.max("ultimo").over(Window.orderBy("recebido_em").rowsBetween(Window.unboundedPreceding, -1))
    return per_delivery.select(F.col("recebido_em").alias("_entrega"), F.timestamp_micros(before - lateness_seconds * 1_000_000).alias("marca_d_agua"))


def _with_watermark(rows: DataFrame, watermarks: DataFrame) -> DataFrame:
    return rows.join(watermarks, rows["recebido_em"] == watermarks["_entrega"]).drop("_entrega")


def _window_start(event: Column) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(event) / WINDOW_SECONDS) * WINDOW_SECONDS)


def _is_late(start: Column) -> Column:
    """True when the window from ``start`` ended at or before the row's watermark."""
    return F.coalesce(F.unix_seconds(start) + WINDOW_SECONDS <= F.unix_micros("marca_d_agua") / 1_000_000, F.lit(False))


def windowed_decline_counts(spark: SparkSession, payments: DataFrame, state_folder: str, audit_path: str, checkpoint: str) -> None:
    """Count attempts and declines per method in tumbling windows of event time.

    Windows are ``[k * window, (k + 1) * window)`` from the epoch.  A row is late when its window ends at or
    before its delivery's watermark; late rows go to the audit table at ``audit_path`` with their event
    time and the ``marca_d_agua`` that they missed.  Counts are kept per delivery, so that
    :func:`read_window_counts` can leave the late ones out.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        _record_deliveries(batch, f"{state_folder}/entregas", batch_id)
        rows = _timed(batch)
        start = _window_start(F.col("processado_em"))
        counts = rows.groupBy("recebido_em", start.alias("janela_inicio"), "forma_pagamento").agg(
            F.count(F.lit(1)).alias("tentativas"), F.count_if(F.coalesce(is_declined(), F.lit(False))).alias("recusadas")
        )
        save_table(counts, f"{state_folder}/contagens/lote={batch_id}")
        marks = delivery_watermarks(spark, f"{state_folder}/entregas", COUNT_LATENESS_SECONDS)
        save_table(_with_watermark(rows, marks).where(_is_late(start)), f"{audit_path}/lote={batch_id}")

    run_to_end(payments.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process))


def read_window_counts(spark: SparkSession, state_folder: str) -> DataFrame:
    """The window counts of :func:`windowed_decline_counts` so far."""
    marks = delivery_watermarks(spark, f"{state_folder}/entregas", COUNT_LATENESS_SECONDS)
    counts = _with_watermark(spark.read.parquet(f"{state_folder}/contagens"), marks)
    return (
        counts.where(~_is_late(F.col("janela_inicio")))
        .groupBy("janela_inicio", "forma_pagamento")
        .agg(F.sum("tentativas").alias("tentativas"), F.sum("recusadas").alias("recusadas"))
    )


def read_late_audit(spark: SparkSession, audit_path: str, schema: T.StructType) -> DataFrame:
    """All late rows recorded by :func:`windowed_decline_counts`."""
    return spark.read.schema(schema).parquet(audit_path).select(*schema.fieldNames())


def late_audit_schema(payment_schema: T.StructType) -> T.StructType:
    """Schema of the late-row audit: the payment columns plus event time and missed watermark."""
    return T.StructType(
        [
            *payment_schema.fields,
            T.StructField("processado_em", T.TimestampType(), True),
            T.StructField("marca_d_agua", T.TimestampType(), True),
        ]
    )


def dedupe_payment_stream(spark: SparkSession, payments: DataFrame, sink_path: str, state_folder: str, checkpoint: str) -> None:
    """Drop repeated payment notifications that come within 24 hours of event time.

    Rows at or before their delivery's watermark are late and dropped.  Of each group of copies the one from
    the earliest delivery, smallest file name among ties, is appended to the table at ``sink_path``.

    That table is also the memory of the stream: copies share their processing time, so a batch is compared
    only with kept rows from its own span of processing times, which Parquet statistics find.
    """
    cols = payments.columns
    identity = F.struct(*[F.col(c) for c in PAYMENT_IDENTITY])

    def process(batch: DataFrame, batch_id: int) -> None:
        _record_deliveries(batch, f"{state_folder}/entregas", batch_id)
        marks = delivery_watermarks(spark, f"{state_folder}/entregas", DEDUPE_LATENESS_SECONDS)
        kept = _with_watermark(_timed(batch), marks).where(F.coalesce(F.col("processado_em") > F.col("marca_d_agua"), F.lit(True)))
        first = kept.groupBy(identity.alias("_key")).agg(F.min(F.struct("recebido_em", "arquivo")).alias("_first"))
        rows = first.select("_key.*", "_first.*").select(*cols)
        if batch_id:
            span = kept.agg(F.min("data_processamento").alias("a"), F.max("data_processamento").alias("b")).first()
            earlier = spark.read.schema(T.StructType([*payments.schema.fields, T.StructField("lote", T.LongType())])).parquet(sink_path)
            earlier = earlier.where((F.col("lote") < batch_id) & F.col("data_processamento").between(span["a"], span["b"]))
            # As structs, keys with NULLs are equal too.
            seen = earlier.select(identity.alias("_seen"))
            rows = rows.withColumn("_key", identity).join(seen, F.col("_key").eqNullSafe(F.col("_seen")), "left_anti").drop("_key")
        save_table(rows, f"{sink_path}/lote={batch_id}")

    run_to_end(payments.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process))
