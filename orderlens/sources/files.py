"""Readers for delivered feed files.

Orders arrive as gzip ``;``-separated CSV with a header line; payments as gzip
JSON Lines with a nested fraud assessment.  Both are read against declared
schemas (never inferred).  Columns of the CSV bind by position; JSON fields by
exact key.  A path argument may be a glob; Spark lists the matching files and
raises ``PATH_NOT_FOUND`` when nothing matches, before any job runs.

Gzip files cannot be split, so each file is one scan task: deliver feeds as
many moderate files rather than one huge one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.lines import CSV_OPTIONS, ORDER_TEXT_SCHEMA, payment_rows, typed_order_fields, with_line_value


def read_orders(spark: SparkSession, path: str, with_source: bool = False, **options: str) -> DataFrame:
    """Read order CSV files into the declared order columns.

    The header line of every file is skipped whatever it says.  Fields are read
    as text and typed by :func:`orderlens.sources.lines.typed_order_fields`, the
    same rules the raw-line parser uses, so both paths give equal rows.  With
    ``with_source`` the file path is kept as ``arquivo``.  Extra reader
    ``options`` (for example ``mode="FAILFAST"`` to stop at a line with the
    wrong number of fields) override the defaults.
    """
    raw = (
        spark.read.options(**CSV_OPTIONS)
        .option("header", "true")
        .option("enforceSchema", "true")
        .options(**options)
        .schema(ORDER_TEXT_SCHEMA)
        .csv(path)
    )
    fields = F.struct(*[F.col(c) for c in ORDER_TEXT_SCHEMA.fieldNames()])
    cols = typed_order_fields(fields)
    if with_source:
        cols = [F.col("_metadata.file_path").alias("arquivo"), *cols]
    return raw.select(*cols)


def read_payments(spark: SparkSession, path: str, with_source: bool = False, mode: str = "PERMISSIVE", **options: str) -> DataFrame:
    """Read payment JSON Lines files into the declared payment columns.

    The lines follow the rules of :func:`orderlens.sources.lines.parse_payment_lines`: a line
    holding an array gives one row per element, an invalid line a row of NULLs, and a wrong-typed
    value nulls that field only.  With ``mode="FAILFAST"`` an invalid line stops the job.  Extra
    ``options`` go to Spark's text reader.
    """
    source = [F.col("_metadata.file_path").alias("arquivo")] if with_source else []
    lines = spark.read.options(**options).text(path).select(*source, "value")
    if mode.upper() == "FAILFAST":
        broken = F.raise_error(F.concat(F.lit("not valid JSON: "), "value")).cast("string")
        lines = with_line_value(lines, "value").withColumn("value", F.when(F.col("_v").isNull(), broken).otherwise(F.col("value"))).drop("_v")
    return payment_rows(lines, "value")
