"""Landed feed tables: one Parquet dataset per table inside a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.schemas import LINEAGE_COLUMNS, ORDER_COLUMNS, PAYMENT_COLUMNS

LINE_COLUMNS = ["arquivo", "linha", "texto"]


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` (for example ``pedidos``) from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def require_columns(df: DataFrame, columns: list[str], name: str) -> DataFrame:
    """``df`` itself, or a clear error naming the columns table ``name`` lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks column(s) {', '.join(missing)}")
    return df


def orders(spark: SparkSession, folder: str) -> DataFrame:
    """The landed order feed: order fields plus ``arquivo`` and ``recebido_em``."""
    return require_columns(load_table(spark, folder, "pedidos"), ORDER_COLUMNS + LINEAGE_COLUMNS, "pedidos")


def payments(spark: SparkSession, folder: str) -> DataFrame:
    """The landed payment feed: payment fields plus ``arquivo`` and ``recebido_em``."""
    return require_columns(load_table(spark, folder, "pagamentos"), PAYMENT_COLUMNS + LINEAGE_COLUMNS, "pagamentos")


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of delivered order files: ``arquivo``, ``linha``, ``texto``."""
    return require_columns(load_table(spark, folder, "pedidos_texto"), LINE_COLUMNS, "pedidos_texto")


def payment_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of delivered payment files: ``arquivo``, ``linha``, ``texto``."""
    return require_columns(load_table(spark, folder, "pagamentos_texto"), LINE_COLUMNS, "pagamentos_texto")
