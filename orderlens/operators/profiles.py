"""Profiles of the feeds: completeness, spellings and delivery timeliness.

All profiles are single-pass aggregations: the tables are scanned once and
grouped on low-cardinality keys (column names, spellings, file names).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.timeutil import hours_between, parse_feed_time
from orderlens.sources.schemas import BRAZILIAN_STATES, PAYMENT_METHODS


def _leaf_columns(df: DataFrame) -> list[tuple[str, object]]:
    """(name, column) for every top-level column and every child of a struct.

    A child of a NULL struct reads as NULL, so it counts as missing.
    """
    out = []
    for f in df.schema.fields:
        out.append((f.name, F.col(f.name)))
        if isinstance(f.dataType, T.StructType):
            for child in f.dataType.fields:
                out.append((f"{f.name}.{child.name}", F.col(f.name).getField(child.name)))
    return out


def null_profile(df: DataFrame, table: str) -> DataFrame:
    """Per column of ``df`` (struct children named with a dot): rows and NULLs.

    One aggregation computes every count; the wide result row is then turned
    into one row per column with ``stack``-like ``inline``.
    """
    leaves = _leaf_columns(df)
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.sum(F.when(c.isNull(), 1).otherwise(0)).alias(f"_n{i}") for i, (_, c) in enumerate(leaves)
    ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(table).alias("tabela"),
                F.lit(name).alias("coluna"),
                F.col("_rows").alias("linhas"),
                F.coalesce(F.col(f"_n{i}"), F.lit(0)).cast("long").alias("nulos"),
            )
            for i, (name, _) in enumerate(leaves)
        ]
    )
    return wide.select(F.inline(rows))


def column_null_profile(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Completeness of both feeds: ``tabela``, ``coluna``, ``linhas``, ``nulos``."""
    return null_profile(orders, "pedidos").unionByName(null_profile(payments, "pagamentos"))


def state_code_profile(orders: DataFrame) -> DataFrame:
    """Every ``UF`` spelling with its row count and whether it is a real state code."""
    return orders.groupBy("UF").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.coalesce(F.col("UF").isin(*BRAZILIAN_STATES), F.lit(False)).alias("valido"),
    )


def payment_method_profile(payments: DataFrame) -> DataFrame:
    """Every payment method spelling with its row count and whether it is canonical."""
    return payments.groupBy("forma_pagamento").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.coalesce(F.col("forma_pagamento").isin(*PAYMENT_METHODS), F.lit(False)).alias("canonico"),
    )


def order_file_profile(orders: DataFrame) -> DataFrame:
    """Per delivered order file: rows, contract failures, repeats and lateness.

    ``repetidas`` is rows minus distinct rows (all columns, NULL equal to NULL):
    counted by first grouping identical rows, so no row set is materialised.
    ``atraso_max_horas`` runs from the earliest creation time to the arrival.
    """
    cols = orders.columns
    per_row = orders.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    prof = per_row.groupBy("arquivo").agg(
        F.max("recebido_em").alias("recebido_em"),
        F.sum("_copies").alias("linhas"),
        F.sum(F.when(F.col("ID_PEDIDO").isNull(), F.col("_copies")).otherwise(0)).alias("sem_id"),
        F.sum(F.when(F.col("DATA_CRIACAO").isNull(), F.col("_copies")).otherwise(0)).alias("sem_data"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("repetidas"),
        F.min("DATA_CRIACAO").alias("_first"),
    )
    return prof.select(
        "arquivo",
        "recebido_em",
        F.col("linhas").cast("long").alias("linhas"),
        F.col("sem_id").cast("long").alias("sem_id"),
        F.col("sem_data").cast("long").alias("sem_data"),
        F.col("repetidas").cast("long").alias("repetidas"),
        hours_between("_first", "recebido_em").alias("atraso_max_horas"),
    )


def payment_file_lag(payments: DataFrame) -> DataFrame:
    """Per delivered payment file: rows, unparsed times, time range and lag."""
    t = parse_feed_time("data_processamento")
    prof = payments.groupBy("arquivo").agg(
        F.max("recebido_em").alias("recebido_em"),
        F.count(F.lit(1)).alias("linhas"),
        F.count_if(t.isNull()).alias("nao_lidos"),
        F.min(t).alias("primeiro"),
        F.max(t).alias("ultimo"),
    )
    return prof.select(
        "arquivo",
        "recebido_em",
        "linhas",
        "nao_lidos",
        "primeiro",
        "ultimo",
        hours_between("primeiro", "recebido_em").alias("atraso_horas"),
    )
