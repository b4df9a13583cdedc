"""One trusted table of orders, rebuilt from both feeds, and what could not go into it.

Ids and state codes are cleaned before anything is resolved, so versions of an order and its payments
find each other however they were spelled.  Rows that are in no order of the ledger are set aside as
they were delivered, with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.codes import clean_code
from orderlens.functions.money import order_total
from orderlens.operators.versions import current_orders, dedupe_payments
from orderlens.plans.order_views import payment_facts
from orderlens.sources.schemas import BRAZILIAN_STATES
from orderlens.sources.sinks import save_table

# Why a row is set aside.
NO_ID, TIED, NO_ORDER = "sem id", "versoes empatadas", "sem pedido"


def order_ledger(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per resolved order with its cleaned fields and what became of its payments."""
    current = current_orders(orders.withColumn("ID_PEDIDO", clean_code("ID_PEDIDO")).withColumn("UF", clean_code("UF")))
    facts = payment_facts(dedupe_payments(payments.withColumn("id_pedido", clean_code("id_pedido")))).withColumnRenamed("id_pedido", "_pid")
    number = lambda c, none=0: F.coalesce(F.col(c), F.lit(none))
    return current.join(facts, current["ID_PEDIDO"] == facts["_pid"], "left").select(
        F.col("ID_PEDIDO").alias("id_pedido"),
        F.when(F.col("UF").isin(*BRAZILIAN_STATES), F.col("UF")).alias("estado"),
        F.col("ID_CLIENTE").alias("id_cliente"),
        F.col("DATA_CRIACAO").alias("data_pedido"),
        order_total().alias("valor_total"),
        number("_tentativas").alias("tentativas"),
        number("_recusas_legitimas").alias("recusas_legitimas"),
        number("_aprovadas").alias("aprovacoes"),
        number("_valor_aprovado", 0.0).alias("valor_aprovado"),
    )


def _left_out(rows: DataFrame, id_col: str, ledger: DataFrame, otherwise: str) -> DataFrame:
    """``rows`` whose cleaned id is not in ``ledger``, unchanged, with ``motivo``."""
    keyed = rows.withColumn("_key", clean_code(id_col))
    ids = ledger.select(F.col("id_pedido").alias("_id"))
    out = keyed.join(ids, keyed["_key"] == ids["_id"], "left_anti")
    return out.withColumn("motivo", F.when(F.col("_key").isNull(), NO_ID).otherwise(otherwise)).drop("_key")


def unresolved_orders(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Delivered order rows without an id, or of an id whose latest versions tie."""
    return _left_out(orders, "ID_PEDIDO", ledger, TIED)


def unmatched_payments(payments: DataFrame, ledger: DataFrame) -> DataFrame:
    """Delivered payment rows without an id, or without an order in the ledger."""
    return _left_out(payments, "id_pedido", ledger, NO_ORDER)


def rebuild_ledger(spark: SparkSession, orders: DataFrame, payments: DataFrame, folder: str) -> DataFrame:
    """Replace the tables ``livro``, ``quarentena_pedidos`` and ``quarentena_pagamentos`` in ``folder``; return the ledger."""
    save_table(order_ledger(orders, payments), f"{folder}/livro")
    ledger = spark.read.parquet(f"{folder}/livro")
    save_table(unresolved_orders(orders, ledger), f"{folder}/quarentena_pedidos")
    save_table(unmatched_payments(payments, ledger), f"{folder}/quarentena_pagamentos")
    return ledger
