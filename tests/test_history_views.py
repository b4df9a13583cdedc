"""Month closings, outage days and cohorts on small made-up feeds."""

from __future__ import annotations

import datetime as dt
import random

from orderlens.functions.codes import clean_code, method_code
from orderlens.operators.versions import current_orders
from orderlens.plans.allocation import unallocated_payments
from orderlens.plans.closing import monthly_close_restatement
from orderlens.plans.cohorts import retention_after_decline
from orderlens.plans.outages import decline_outage_days, is_outlier
from tests.fixtures import order, orders, payment, payments


def test_codes(spark):
    texts = [" cartão crédito ", "Cartão", "pix", "  ", None, "débito\t"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", method_code("t"), clean_code("t"))
    assert [tuple(r)[1:] for r in sorted(rows.collect())] == [
        ("CARTAO_CREDITO", "CARTãO CRéDITO"), ("CARTAO", "CARTÃO"), ("PIX", "PIX"), ("", None), (None, None), ("DEBITO\t", "DéBITO\t"),
    ]


def test_orders_and_declines_that_came_after_the_close(spark):
    may, june, close, later = "2025-05-20 00:00:00", "2025-06-20 00:00:00", "2025-06-01 00:00:00", "2025-06-05 00:00:00"
    shop = [
        order("A", may, rec=may),
        order("A", may, rec=later, price=11.0),  # corrected after the close
        order("B", may, rec=close),  # delivered on the very instant of the close
        order("C", may, rec=may),
        order("C", june, rec=later),  # moved to another month
        order("D", may, rec=may),  # declined after the close
        order("E", may, rec=may),
        order("E", may, rec=later, qty=3),
        order("E", may, rec=later, qty=4),  # unknown since the correction
        order("F", may, rec=may, price=None),
        order("G", None, rec=may),
        order("H", may, rec=may),
    ]
    paid = [payment(x, rec=may) for x in "ABCEFG"] + [payment("D", rec=later), payment("H", rec=may, fraude=None), payment(None, rec=may)]
    for repeat in (1, 3):
        rows = monthly_close_restatement(orders(spark, shop * repeat), payments(spark, paid * repeat)).collect()
        assert sorted(tuple(r) for r in rows) == [
            (dt.date(2025, 5, 1), 4, 60.0, 4, 62.0, 2, 2),  # then A C E F, now A B D F
            (dt.date(2025, 6, 1), 1, 20.0, 1, 20.0, 0, 0),
        ]


def test_a_day_on_the_limit_stands_out(spark):
    # 25 of 100 declined before: at 48 attempts three standard deviations are 9 declines above the usual 12.
    counts = [(21, 48, 25, 100), (20, 48, 25, 100), (0, 5, 0, 0), (1, 5, 0, 50), (5, 5, 50, 50), (5, 5, 5, 50)]
    big = [(21 * 10**8, 48 * 10**8, 25 * 10**8, 100 * 10**8)]
    rows = spark.createDataFrame(counts + big, "r long, n long, br long, bn long").select("r", "n", "br", "bn", is_outlier("r", "n", "br", "bn").alias("out"))
    assert {tuple(x)[:4]: x["out"] for x in rows.collect()} == {
        c: c[0] * c[3] > c[1] * c[2] and (c[0] * c[3] - c[1] * c[2]) ** 2 >= 9 * c[1] * c[2] * (c[3] - c[2]) for c in counts + big
    }


def test_outages_look_back_28_days_of_the_calendar(spark):
    rng, start = random.Random(5), dt.date(2025, 1, 1)
    rows, plain = [], {}
    for i in range(600):
        day, status, method = start + dt.timedelta(days=rng.choice([0, 1, 2, 20, 28, 29, 60, 88])), rng.random() < 0.6, rng.choice(["PIX", "boleto", None])
        rows.append(payment(f"P{i}" if i % 9 else None, status=status, method=method, amount=float(i), when=f"{day}T10:00:00"))
        n, r = plain.get((day, method and method.upper()), (0, 0))
        plain[day, method and method.upper()] = (n + 1, r + (not status))
    copies = [(r[0], r[1] and f" {r[1].lower()}", *r[2:6], "other file", r[7]) for r in rows[::3]]
    odd = [payment("X", status=None), payment("X", when="2025-01-01"), payment("X", when=None)]
    found = {(r["dia"], r["metodo"]): tuple(r)[2:6] for r in decline_outage_days(payments(spark, rows + copies + odd)).collect()}
    near = lambda day, other: 1 <= (day - other).days <= 28
    assert found == {
        (day, m): (n, r, sum(v[0] for (d, k), v in plain.items() if k == m and near(day, d)), sum(v[1] for (d, k), v in plain.items() if k == m and near(day, d)))
        for (day, m), (n, r) in plain.items()
    }


def test_cohorts_follow_customers_over_months(spark):
    shop = [
        order("A1", "2025-01-05 00:00:00", client=1),
        order("A2", "2025-01-25 00:00:00", client=1),
        order("A3", "2026-02-01 00:00:00", client=1),
        order("B1", "2025-01-31 23:59:59", client=2),
        order("C2", "2025-01-10 00:00:00", client=3),
        order("C1", "2025-01-10 00:00:00", client=3),  # first by its id
        order("D1", "2025-02-01 00:00:00", client=4),
        order("E1", None, client=5),
        order("F1", client=None),
    ]
    paid = [payment("A1"), payment("A1", status=True), payment("B1"), payment("C1"), payment("C2", status=True), payment("D1", fraude=True), payment(None)]
    january, february = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    for repeat in (1, 2):
        rows = retention_after_decline(current_orders(orders(spark, shop * repeat)), payments(spark, paid * repeat)).collect()
        assert sorted(tuple(r) for r in rows) == [
            (january, "pago", 0, 1, 1, 1.0),
            (january, "pago", 13, 1, 1, 1.0),
            (january, "recusado", 0, 2, 2, 1.0),
            (february, "outro", 0, 1, 1, 1.0),
        ]


def test_payments_without_an_order_find_it_by_amount_and_time(spark):
    day = "2025-06-01 12:00:00"
    shop = [order(x, day, price=p, qty=1) for x, p in [("A", 10.0), ("B", 20.0), ("C", 20.0), ("D", 30.0), ("E", 40.0), ("F", 50.0), ("G", None)]]
    paid = lambda id_, amount, when, **more: payment(id_, True, amount=amount, when=when, **more)
    lost = [
        paid(None, 10.004, "2025-06-04T12:00:00"),  # A, on the last second of the three days
        paid("X1", 20.0, "2025-06-01T12:00:00"),  # B or C
        paid("X2", 30.0, "2025-06-02T00:00:00"),  # D, which X3 wants too
        paid("X3", 30.0, "2025-06-03T00:00:00"),
        paid("X4", 40.0, "2025-06-04T12:00:01"),  # too late for E
        paid("X5", 50.0, "2025-06-02T00:00:00"),  # F is paid already
        paid("X6", 10.01, "2025-06-02T00:00:00"),  # a cent too much for A
    ]
    others = [paid(" f ", 50.0, "2025-06-01T13:00:00"), payment("X7", amount=10.0), paid("X8", None, "2025-06-02T00:00:00"), paid("X9", -1.0, "2025-06-02T00:00:00"), paid("Y", 10.0, "soon")]
    for repeat in (1, 2):
        found = {r["id_pedido"]: (r["candidatos"], r["pedido_sugerido"]) for r in unallocated_payments(orders(spark, shop * repeat), payments(spark, (lost + others) * repeat)).collect()}
        assert found == {None: (1, "A"), "X1": (2, None), "X2": (1, None), "X3": (1, None), "X4": (0, None), "X5": (0, None), "X6": (0, None)}


def test_no_rows(spark):
    nothing = orders(spark, []), payments(spark, [])
    assert monthly_close_restatement(*nothing).count() == retention_after_decline(*nothing).count() == decline_outage_days(nothing[1]).count() == unallocated_payments(*nothing).count() == 0
