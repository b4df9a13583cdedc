"""Declared schemas of the two feeds and of the report.

Field names are the feed contracts (upper case for orders, lower case for
payments) and stay as delivered.  ``id_pedido``, ``status``, ``fraude`` and
``ID_PEDIDO`` are declared required; file readers cannot enforce that, so the
validators in :mod:`orderlens.operators.validation` check it.
"""

from __future__ import annotations

from pyspark.sql import types as T

FRAUD_ASSESSMENT = T.StructType(
    [
        T.StructField("fraude", T.BooleanType(), False),
        T.StructField("score", T.DoubleType(), True),
    ]
)

PAYMENT_SCHEMA = T.StructType(
    [
        T.StructField("id_pedido", T.StringType(), False),
        T.StructField("forma_pagamento", T.StringType(), True),
        T.StructField("valor_pagamento", T.DoubleType(), True),
        T.StructField("status", T.BooleanType(), False),
        T.StructField("data_processamento", T.StringType(), True),
        T.StructField("avaliacao_fraude", FRAUD_ASSESSMENT, True),
    ]
)

ORDER_SCHEMA = T.StructType(
    [
        T.StructField("ID_PEDIDO", T.StringType(), False),
        T.StructField("PRODUTO", T.StringType(), True),
        T.StructField("VALOR_UNITARIO", T.DoubleType(), True),
        T.StructField("QUANTIDADE", T.LongType(), True),
        T.StructField("DATA_CRIACAO", T.TimestampType(), True),
        T.StructField("UF", T.StringType(), True),
        T.StructField("ID_CLIENTE", T.LongType(), True),
    ]
)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("id_pedido", T.StringType(), True),
        T.StructField("estado", T.StringType(), True),
        T.StructField("forma_pagamento", T.StringType(), True),
        T.StructField("valor_total", T.DoubleType(), True),
        T.StructField("data_pedido", T.TimestampType(), True),
    ]
)

# Lineage columns that the landed tables carry next to the feed fields.
LINEAGE_COLUMNS = ["arquivo", "recebido_em"]

ORDER_COLUMNS = [f.name for f in ORDER_SCHEMA.fields]
PAYMENT_COLUMNS = [f.name for f in PAYMENT_SCHEMA.fields]
REPORT_COLUMNS = [f.name for f in REPORT_SCHEMA.fields]

# Columns that identify a payment notification; copies agree on all of them.
PAYMENT_IDENTITY = PAYMENT_COLUMNS

# Feed globs, relative to the delivery root.
ORDER_FEED_GLOB = "entrada/pedidos/*.csv.gz"
PAYMENT_FEED_GLOB = "entrada/pagamentos/*.json.gz"

# The 27 Brazilian federative-unit codes.
BRAZILIAN_STATES = (
    "AC AL AM AP BA CE DF ES GO MA MG MS MT PA PB PE PI PR RJ RN RO RR RS SC SE SP TO"
).split()

# Canonical spellings of the payment method.
PAYMENT_METHODS = ("PIX", "CARTAO_CREDITO", "BOLETO", "CARTAO_DEBITO")


def nullable(schema: T.StructType) -> T.StructType:
    """The same schema with every field (also nested) nullable, as files are read."""
    fields = []
    for f in schema.fields:
        dt = nullable(f.dataType) if isinstance(f.dataType, T.StructType) else f.dataType
        fields.append(T.StructField(f.name, dt, True))
    return T.StructType(fields)
