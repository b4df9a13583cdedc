"""The declined-legitimate report.

Which orders of a year had a payment declined although the fraud check judged
it legitimate?  One row per matching pair of an order row of that year and a
declined-legitimate payment row: repeated attempts give repeated rows, each
with the full order total, and an order approved at another attempt still
appears.  Columns: ``id_pedido``, ``estado``, ``forma_pagamento``,
``valor_total``, ``data_pedido``; sorted by state, method and order time with
NULLs first and text in binary order.

Plan shape: both filters reach the scans (the year as a pushed timestamp range,
``status`` as a pushed predicate), only the needed columns are read, and the
join is a plain equi-join that Spark may broadcast when the filtered orders are
small and otherwise sort-merges, splitting skewed ids adaptively.  The single
global sort runs last, on the five output columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.money import order_total
from orderlens.functions.timeutil import time_column
from orderlens.operators.filters import DEFAULT_YEAR, filter_declined_legitimate, filter_order_year
from orderlens.operators.joins import pair_orders_payments
from orderlens.sources.files import read_orders, read_payments
from orderlens.sources.schemas import REPORT_COLUMNS
from orderlens.sources.sinks import save_table

REPORT_ORDER = ["estado", "forma_pagamento", "data_pedido"]


TIE = "_tie"
# Payment fields that tell one order's attempts apart: their hash breaks ties.
TIE_COLUMNS = ("data_processamento", "arquivo")


def report_pairs(orders: DataFrame, payments: DataFrame, tiebreak: bool = False) -> DataFrame:
    """Order/payment pairs shaped into the five report columns, unfiltered.

    With ``tiebreak`` a hidden ``_tie`` column (a hash of the payment row) is
    kept for :func:`sort_report`: one order can hold a large share of all
    attempts, and its report rows share state, method and order time, so
    without it a range-partitioned sort would send them all to one task.
    """
    o = orders.select(
        "ID_PEDIDO",
        "UF",
        order_total().alias("valor_total"),
        time_column(orders, "DATA_CRIACAO").cast("timestamp").alias("DATA_CRIACAO"),
    )
    tie_cols = [c for c in TIE_COLUMNS if c in payments.columns]
    p = payments.withColumn(TIE, F.xxhash64(*tie_cols)) if tiebreak and tie_cols else payments
    tiebreak = tiebreak and bool(tie_cols)
    pairs = pair_orders_payments(o, p, ["forma_pagamento", *([TIE] if tiebreak else [])])
    return pairs.select(
        F.col("ID_PEDIDO").alias("id_pedido"),
        F.col("UF").alias("estado"),
        "forma_pagamento",
        "valor_total",
        F.col("DATA_CRIACAO").alias("data_pedido"),
        *([TIE] if tiebreak else []),
    )


def project_report_columns(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Every order/payment pair in the five report columns, no filters, unordered."""
    return report_pairs(orders, payments)


def sort_report(report: DataFrame) -> DataFrame:
    """Global ascending sort by state, method and order time, NULLs first.

    Rows equal in the three keys may come in any order; when ``report``
    carries ``_tie`` it refines the order so that such rows can be spread over
    several sort partitions, and it is dropped from the result.
    """
    keys = [F.col(c).asc_nulls_first() for c in REPORT_ORDER]
    if TIE in report.columns:
        return report.orderBy(*keys, F.col(TIE)).drop(TIE)
    return report.orderBy(*keys)


def declined_legit_rows(
    orders: DataFrame, payments: DataFrame, year: int = DEFAULT_YEAR, tiebreak: bool = False
) -> DataFrame:
    """The report's rows, unordered: the input of every report summary."""
    return report_pairs(filter_order_year(orders, year), filter_declined_legitimate(payments), tiebreak)


def declined_legit_report(orders: DataFrame, payments: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """The declined-legitimate report for ``year``, sorted (see module doc)."""
    return sort_report(declined_legit_rows(orders, payments, year, tiebreak=True)).select(*REPORT_COLUMNS)


def run_report_job(
    spark: SparkSession,
    orders_path: str,
    payments_path: str,
    output_path: str,
    year: int = DEFAULT_YEAR,
) -> None:
    """Files to files: read both feeds, build the report, write it as Parquet.

    ``orders_path`` and ``payments_path`` may be globs; when either matches no
    file the read fails before anything is written.  Earlier output in
    ``output_path`` is replaced.  Each written file holds a contiguous range of
    the sort order, so reading the part files in name order gives report order.
    """
    orders = read_orders(spark, orders_path)
    payments = read_payments(spark, payments_path)
    save_table(declined_legit_report(orders, payments, year), output_path, mode="overwrite")
