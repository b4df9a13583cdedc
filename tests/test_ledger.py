"""The order ledger and its quarantines on small feeds with every kind of unusable row."""

from __future__ import annotations

from orderlens.plans.ledger import NO_ID, NO_ORDER, TIED, rebuild_ledger
from tests.fixtures import order, orders, payment, payments

ORDERS = [
    order("P1", uf="SP"),
    order(" p1 ", uf=" rj", rec="2025-06-03 00:00:00", price=5.0),  # a correction, spelled differently
    order("P1", uf="RJ ", rec="2025-06-03 00:00:00", price=5.0),  # and its repetition
    order("P2", uf="XX", price=None),
    order("P3", qty=1),
    order("P3", qty=3),  # which of the two holds is unknown
    order(None),
    order("   "),
    order("P4"),
]
PAYMENTS = [
    payment("p1"),
    payment("P1 "),  # the same notification again
    payment("P1", status=True, amount=7.5),
    payment("P1", status=True, amount=None),
    payment("P1", assessment=False),
    payment("P3"),
    payment("", status=True),
    payment("P9"),
]


def test_ledger_and_quarantines(spark, scratch):
    for repeat in (1, 2):  # repeated rows change nothing, and a rebuild replaces the tables
        rows = {r["id_pedido"]: tuple(r)[1:] for r in rebuild_ledger(spark, orders(spark, ORDERS * repeat), payments(spark, PAYMENTS * repeat), scratch).drop("data_pedido").collect()}
        assert rows == {
            "P1": ("RJ", 1, 10.0, 4, 1, 2, 7.5),
            "P2": (None, 1, None, 0, 0, 0, 0.0),
            "P4": ("SP", 1, 20.0, 0, 0, 0, 0.0),
        }
        left = spark.read.parquet(f"{scratch}/quarentena_pedidos")
        assert left.columns == [*orders(spark, []).columns, "motivo"]
        assert sorted((str(r["ID_PEDIDO"]), r["motivo"]) for r in left.collect()) == sorted([("   ", NO_ID), ("None", NO_ID), ("P3", TIED), ("P3", TIED)] * repeat)
        left = spark.read.parquet(f"{scratch}/quarentena_pagamentos").collect()
        assert sorted((r["id_pedido"], r["motivo"]) for r in left) == sorted([("", NO_ID), ("P3", NO_ORDER), ("P9", NO_ORDER)] * repeat)


def test_empty_feeds(spark, scratch):
    assert rebuild_ledger(spark, orders(spark, []), payments(spark, []), scratch).count() == 0
