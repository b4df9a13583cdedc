"""History before each attempt, and products ordered together, against plain counting on made-up feeds."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from orderlens.operators.lookback import frequent, running_before, sums_before
from orderlens.operators.versions import current_orders
from orderlens.plans.attempt_history import attempt_history_features
from orderlens.plans.companions import product_companions
from tests.fixtures import order, orders, payment, payments

DAY = 86400


@pytest.mark.parametrize("days", [1, 2, 30])
def test_sums_look_back_to_the_second(spark, days):
    rng = random.Random(days)
    # Many rows lie exactly on, or a second beside, the ends of other rows' frames and of days.
    times = [rng.choice([0, 1, days - 1, days, days + 1, 40]) * DAY + rng.choice([-1, 0, 1, 3600]) for _ in range(300)]
    rows = [(rng.choice(["hot", "hot", "cold", None]), t, rng.randint(0, 3)) for t in times]
    found = sums_before(spark.createDataFrame(rows, "k string, t long, v long"), ["k"], "t", ["v"], days).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(
        str((k, t, sum(v for k2, t2, v in rows if k2 == k and t - days * DAY <= t2 < t))) for k, t in {(k, t) for k, t, _ in rows}
    )


def test_no_frame_is_summed_up_again_for_each_row(spark):
    rows = spark.createDataFrame([("a", DAY, 1)], "k string, t long, v long")
    plan = sums_before(rows, ["k"], "t", ["v"], 30)._jdf.queryExecution().executedPlan().toString().lower()
    frames = re.findall(r"specifiedwindowframe\(\w+, ([^,]+),", plan)
    assert frames and all(start.startswith("unboundedpreceding") for start in frames)


def test_only_keys_cut_into_hours_are_sorted_twice(spark):
    rows = spark.createDataFrame([("a", DAY, 1), ("b", DAY, 1), (None, DAY, 1)], "k string, t long, v long")
    left = running_before(rows, rows, "k", "t", ["v"], 1, spread=F.lit(False))
    plan = left._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" not in plan and left.count() == 3


def test_missing_keys_are_always_cut_into_hours(spark):
    rows = spark.createDataFrame([(None,), ("a",)], "k string")
    assert {r.k: r.cut for r in rows.select("k", frequent(rows, "k").alias("cut")).collect()} == {None: True, "a": False}


@pytest.mark.parametrize("days", [None, 1])
def test_keys_in_one_piece_or_cut_into_hours(spark, days):
    rng = random.Random(5)
    data = [(i, rng.choice("ab"), rng.randint(0, 60) * 1800 + rng.choice([-1, 0, 1]) + DAY, rng.randint(0, 3)) for i in range(200)]
    rows = spark.createDataFrame(data, "i long, k string, t long, v long")
    found = running_before(rows, rows, "k", "t", ["v"], days, spread=F.col("k") == "a", latest=None if days else "last").collect()
    expected = set()
    for i, k, t, _ in data:
        before = [(t2, v) for _, k2, t2, v in data if k2 == k and t2 < t]
        total = sum(v for t2, v in before if days is None or t2 >= t - days * DAY)
        expected.add((i, k, t, total) if days else (i, k, t, total, max((t2 for t2, _ in before), default=None)))
    assert len(found) == len(data) and set(map(tuple, found)) == expected


def test_history_known_before_each_attempt(spark, scratch):
    shop = [order("A", client=1), order("B", client=1), order("C", client=None), order("D", client=2), order("D", client=3)]  # whose D is, is unknown
    paid = [
        payment("A", when="2025-06-01T10:00:00"),
        payment("A", when="2025-06-01T10:00:00", status=True),  # the same second: neither knows of the other
        payment("A", when="2025-06-01T11:30:00", status=None),
        payment("B", when="2025-07-01T10:00:00", method=None),  # 30 days after the first two
        payment("B", when="2025-07-01T10:00:01", method=None, status=True),
        payment("C", when="2025-06-02T10:00:00"),
        payment("D", when="2025-06-02T10:00:01"),
        payment("a", when="2025-06-02T10:00:01", method="pix"),  # ids and methods compare exactly
        payment(None), payment("A", when="2025-06-31T10:00:00"), payment("A", when=None),
    ]
    expected = {
        ("A", "2025-06-01T10:00:00", False): (0, 0, None, 0, 0, None),
        ("A", "2025-06-01T10:00:00", True): (0, 0, None, 0, 0, None),
        ("A", "2025-06-01T11:30:00", None): (2, 1, 1.5, 2, 1, 0.5),
        ("B", "2025-07-01T10:00:00", False): (0, 0, None, 3, 1, None),
        ("B", "2025-07-01T10:00:01", True): (1, 1, 1 / 3600, 2, 1, 0.0),
        ("C", "2025-06-02T10:00:00", False): (0, 0, None, None, None, 0.5),
        ("D", "2025-06-02T10:00:01", False): (0, 0, None, None, None, 0.0),
        ("a", "2025-06-02T10:00:01", False): (0, 0, None, None, None, None),
    }
    features = lambda rows: {(r["id_pedido"], r["data_processamento"], r["status"]): tuple(r)[6:] for r in rows}
    for repeat in (1, 3):
        rows = attempt_history_features(orders(spark, shop * repeat), payments(spark, paid * repeat), f"{scratch}/{repeat}").collect()
        assert len(rows) == len(expected) and features(rows) == expected
    early = [p for p in paid if p[4] and p[4] < "2025-06-15"]
    assert features(attempt_history_features(orders(spark, shop), payments(spark, early), f"{scratch}/early").collect()).items() <= expected.items()


def companions_by_counting(rows: list[tuple[int | None, str | None]], top: int) -> set[tuple]:
    buyers: dict[str, set] = {}
    for c, p in rows:
        if c is not None and p and p.strip(" "):
            buyers.setdefault(p.strip(" ").upper(), set()).add(c)
    found = set()
    for p, mine in buyers.items():
        scored = sorted((-len(mine & theirs) / len(mine | theirs), q, len(mine & theirs)) for q, theirs in buyers.items() if q != p and mine & theirs)
        found |= {(p, q, i, n, -s) for i, (s, q, n) in enumerate(scored[:top], 1)}
    return found


@pytest.mark.parametrize("wide", [0, 3, 8, 1000])
def test_companions_do_not_depend_on_how_wide_customers_are_counted(spark, scratch, wide):
    rng = random.Random(11)
    products = [f"p{i:02}" for i in range(40)]
    bought = [(c, p) for c in (1, 2, 3) for p in rng.sample(products, 25)]  # accounts with most of the catalogue
    bought += [(rng.randint(4, 30), rng.choice(products[:25])) for _ in range(90)]
    bought += [(4, " P01 "), (5, "água"), (6, "ÁGUA"), (5, "só"), (7, "  "), (8, None), (None, "p02"), (99, "alone")]
    shop = orders(spark, [order(f"N{i}", client=c, product=p) for i, (c, p) in enumerate(bought)] * 2)
    found = product_companions(current_orders(shop), scratch, wide=wide, top=3).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == companions_by_counting(bought, 3)


def test_no_rows(spark, scratch):
    nothing = orders(spark, []), payments(spark, [])
    assert attempt_history_features(*nothing, f"{scratch}/a").count() == product_companions(current_orders(nothing[0]), f"{scratch}/b").count() == 0
