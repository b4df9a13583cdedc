"""The list of buyers to win back follows late, repeated and missing payment rows."""

from __future__ import annotations

import os

from orderlens.streaming.recovery import attempt_times, contacts, keep_contacts
from orderlens.streaming.sources import file_stream
from tests.fixtures import order, orders, payment, payments, ts


def listed(df):
    return {r["id_pedido"]: (r["ID_CLIENTE"], r["valor_total"], r["aprovado_em"] is not None) for r in df.collect()}


def test_list_after_each_delivery(spark, scratch):
    shop = orders(spark, [order(x, client=i) for i, x in enumerate("ABCDEF")] + [order("G", client=None), order("F", client=9, rec="2025-06-03 00:00:00")])
    first = [
        payment("A", when="2025-06-01T10:00:00"),
        payment("B", when="2025-06-01T10:00:00"),
        payment("C", when="2025-06-01T10:00:00", fraude=True),
        payment("D", when="2025-06-02T11:00:00"),  # its day of patience has not ended yet
        payment("E", when="2025-06-01T10:00:00"),
        payment("E", when="2025-06-02T10:00:00", status=True),  # on the last second of the day
        payment("F", when="2025-06-01T10:00:00"),
        payment("G", when="2025-06-01T10:00:00"),  # nobody to contact
        payment("H", when="2025-06-01T10:00:00"),  # no such order
        payment(None, when="2025-06-01T10:00:00", rec="2025-06-03 10:00:00"),  # moves the clock all the same
        payment("A", when="2025-06-01 09:00:00"),  # not a feed time
        payment("A", when=None, status=None, assessment=False),
    ]
    late = [
        payment("B", when="2025-06-01T12:00:00", status=True, rec="2025-06-20 00:00:00"),
        payment("F", when="2025-06-05T12:00:00", status=True, rec="2025-06-20 00:00:00"),
        first[0],
    ]
    source, table, changes, state = (os.path.join(scratch, x) for x in ("entrada", "contatos", "mudancas", "estado"))
    rows = payments(spark, first)

    def run():
        keep_contacts(spark, file_stream(spark, f"{source}/*", rows.schema, files_per_trigger=1), shop, table, changes, state)
        return listed(spark.read.parquet(table))

    rows.coalesce(1).write.parquet(f"{source}/1")
    assert run() == {"A": (0, 20.0, False), "B": (1, 20.0, False), "F": (9, 20.0, False)}
    assert run() == {"A": (0, 20.0, False), "B": (1, 20.0, False), "F": (9, 20.0, False)}
    payments(spark, late).coalesce(1).write.parquet(f"{source}/2")
    # B was approved in time after all, F later; by now D has waited a day too.
    want = {"A": (0, 20.0, False), "D": (3, 20.0, False), "F": (9, 20.0, True)}
    assert run() == want
    assert listed(contacts(attempt_times(payments(spark, late + first + late)), shop)) == want


def test_nothing_delivered(spark):
    assert contacts(attempt_times(payments(spark, [])), orders(spark, [order("A")])).count() == 0


def test_decline_before_the_first_one_moves_the_day(spark):
    shop = orders(spark, [order("A")])
    rows = [payment("A", when="2025-06-03T10:00:00"), payment("A", when="2025-06-01T10:00:00", rec="2025-06-09 00:00:00"), payment("A", when="2025-06-02T12:00:00", status=True)]
    (row,) = contacts(attempt_times(payments(spark, rows)), shop).collect()
    assert row["recusa"].timestamp() == ts("2025-06-01 10:00:00").timestamp()
