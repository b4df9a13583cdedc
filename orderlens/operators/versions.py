"""Resolve repeated deliveries: current order versions, payment copies, history.

The shop re-sends corrected orders in later files and sometimes repeats rows;
the provider repeats notifications and re-delivers whole files.  These
operators collapse such repeats with aggregations only, which spill and hold
one row per group at a time.  Payment copies are combined before the shuffle;
all delivered versions of one order id pass through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.timeutil import utc_text
from orderlens.operators.sequence import day_bucket, ordered_scan
from orderlens.sources.schemas import LINEAGE_COLUMNS, ORDER_COLUMNS, PAYMENT_IDENTITY

ORDER_TABLE_COLUMNS = [*ORDER_COLUMNS, *LINEAGE_COLUMNS]
_VERSION_FIELDS = [c for c in ORDER_COLUMNS if c != "ID_PEDIDO"]


def current_orders(orders: DataFrame) -> DataFrame:
    """One current version per order id: the row from the latest delivered file.

    Latest means greatest ``recebido_em``, then greatest ``arquivo``.  Identical
    rows count once; when different rows tie for latest, the id is left out.
    Rows with a NULL id are dropped.  Ids compare exactly.

    One shuffle by id serves two aggregations, no window: first per (id, arrival, file) the smallest and
    greatest row (equal exactly when the rows there are all identical), then per
    id the greatest (arrival, file) with that uniqueness flag.
    """
    row = F.struct(*[F.col(c) for c in _VERSION_FIELDS])
    per_file = (
        orders.where(F.col("ID_PEDIDO").isNotNull())
        .repartition("ID_PEDIDO")
        .groupBy("ID_PEDIDO", "recebido_em", "arquivo")
        .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
        .select(
            "ID_PEDIDO",
            F.struct(
                "recebido_em",
                "arquivo",
                F.col("_lo").eqNullSafe(F.col("_hi")).alias("_single"),
                F.col("_hi").alias("_row"),
            ).alias("_v"),
        )
    )
    latest = per_file.groupBy("ID_PEDIDO").agg(F.max("_v").alias("_v")).where(F.col("_v._single"))
    return latest.select(
        "ID_PEDIDO",
        *[F.col("_v._row").getField(c).alias(c) for c in _VERSION_FIELDS],
        F.col("_v.arquivo").alias("arquivo"),
        F.col("_v.recebido_em").alias("recebido_em"),
    ).select(*ORDER_TABLE_COLUMNS)


def dedupe_payments(payments: DataFrame) -> DataFrame:
    """One row per group of payment copies, with the earliest copy's lineage.

    Copies agree on all six payment fields (both fraud children included), NULL
    equal to NULL.  Keeps ``arquivo`` and ``recebido_em`` of the earliest copy
    (smallest arrival, then smallest file name) and counts the copies.
    """
    return (
        payments.groupBy(*PAYMENT_IDENTITY)
        .agg(F.min(F.struct("recebido_em", "arquivo")).alias("_first"), F.count(F.lit(1)).alias("copias"))
        .select(
            *PAYMENT_IDENTITY,
            F.col("_first.arquivo").alias("arquivo"),
            F.col("_first.recebido_em").alias("recebido_em"),
            "copias",
        )
    )


def _as_text(df: DataFrame, c: str, value):
    """A field value as text; times as ``yyyy-MM-dd HH:mm:ss`` UTC."""
    if df.schema[c].dataType.typeName() == "timestamp":
        return utc_text(value)
    return value.cast("string")


def order_correction_history(orders: DataFrame) -> DataFrame:
    """Every field change between consecutive delivered versions of an order.

    Identical rows count once; versions of an id are ordered by arrival, then
    file name; ids with two different rows in the same (arrival, file) are left
    out.  One row per changed field of each version after the first:
    ``ID_PEDIDO``, ``versao`` (2, 3, ...), ``coluna``, ``antes``, ``depois``
    (as text; times as ``yyyy-MM-dd HH:mm:ss`` UTC) and the newer version's
    ``arquivo`` and ``recebido_em``.
    """
    # One version per (id, arrival, file); two different rows there make the
    # id ambiguous, which the scan's per-id total of such versions detects.
    row = F.struct(*[F.col(c) for c in _VERSION_FIELDS])
    versions = (
        orders.where(F.col("ID_PEDIDO").isNotNull())
        .groupBy("ID_PEDIDO", "recebido_em", "arquivo")
        .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    )
    texts = versions.select(
        "ID_PEDIDO",
        "arquivo",
        "recebido_em",
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).cast("long").alias("_tied"),
        *[_as_text(orders, c, F.col("_hi").getField(c)).alias(c) for c in _VERSION_FIELDS],
    )
    scanned = ordered_scan(
        texts,
        keys=["ID_PEDIDO"],
        order_cols=["recebido_em", "arquivo"],
        bucket=day_bucket("recebido_em"),
        carry=_VERSION_FIELDS,
        running=["_tied"],
        totals=True,
    ).where((F.col("_all__tied") == 0) & (F.col("_pos") > 1))
    changes = F.array(
        *[
            F.struct(
                F.lit(c).alias("coluna"),
                F.col(f"_prev_{c}").alias("antes"),
                F.col(c).alias("depois"),
                (~F.col(f"_prev_{c}").eqNullSafe(F.col(c))).alias("_changed"),
            )
            for c in _VERSION_FIELDS
        ]
    )
    return (
        scanned.select(
            "ID_PEDIDO",
            F.col("_pos").cast("int").alias("versao"),
            "arquivo",
            "recebido_em",
            F.explode(F.filter(changes, lambda s: s.getField("_changed"))).alias("_c"),
        )
        .select(
            "ID_PEDIDO",
            "versao",
            F.col("_c.coluna").alias("coluna"),
            F.col("_c.antes").alias("antes"),
            F.col("_c.depois").alias("depois"),
            "arquivo",
            "recebido_em",
        )
    )


def order_versions(orders: DataFrame) -> DataFrame:
    """Every delivered version of an order: one row per id, arrival and file.

    ``versao`` holds the order's fields.  ``unica`` is false where that file had different rows for
    the id, so that none of them can be taken.  An id has at most one row per delivered file.
    """
    row = F.struct(*[F.col(c) for c in _VERSION_FIELDS])
    return (
        orders.where(F.col("ID_PEDIDO").isNotNull())
        .groupBy("ID_PEDIDO", "recebido_em", "arquivo")
        .agg(F.max(row).alias("versao"), F.min(row).eqNullSafe(F.max(row)).alias("unica"))
    )
