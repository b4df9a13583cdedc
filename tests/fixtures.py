"""Small hand-made feed rows for unit tests.

All ids, products, times and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

ORDERS_DDL = (
    "ID_PEDIDO string, PRODUTO string, VALOR_UNITARIO double, QUANTIDADE bigint, DATA_CRIACAO timestamp, "
    "UF string, ID_CLIENTE bigint, arquivo string, recebido_em timestamp"
)
PAYMENTS_DDL = (
    "id_pedido string, forma_pagamento string, valor_pagamento double, status boolean, data_processamento string, "
    "avaliacao_fraude struct<fraude:boolean,score:double>, arquivo string, recebido_em timestamp"
)

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A UTC instant from ``yyyy-mm-dd hh:mm:ss`` text."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def orders(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, ORDERS_DDL)


def payments(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, PAYMENTS_DDL)


def order(id_, time="2025-06-01 12:00:00", price=10.0, qty=2, uf="SP", client=1, product="P", arquivo="o1", rec="2025-06-02 00:00:00"):
    return (id_, product, price, qty, ts(time) if time else None, uf, client, arquivo, ts(rec))


def payment(id_, status=False, fraude=False, method="PIX", amount=20.0, when="2025-06-01T12:05:00", score=0.1, arquivo="p1", rec="2025-06-02 00:00:00", assessment=True):
    review = (fraude, score) if assessment else None
    return (id_, method, amount, status, when, review, arquivo, ts(rec))
