"""Skew-safe ordered scans and order statistics against brute-force answers.

The rows are random, made up for the tests, with one hot key holding a third of them.
"""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from orderlens.operators.sequence import day_bucket, ordered_scan
from orderlens.operators.stats import value_at_rank

BASE = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _events(n=3000, seed=3):
    rnd = random.Random(seed)
    rows, used = [], set()
    for i in range(n):
        key = "HOT" if rnd.random() < 0.34 else f"K{rnd.randrange(40)}"
        while True:
            t = BASE + dt.timedelta(seconds=rnd.randrange(0, 20 * 86400))
            if (key, t) not in used:
                used.add((key, t))
                break
        rows.append((key, t, rnd.randrange(100), rnd.choice(["PIX", "BOLETO", None])))
    return rows


def test_ordered_scan_matches_sorting(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "k string, t timestamp, v int, m string")
    out = ordered_scan(df, ["k"], ["t"], day_bucket("t"), carry=["m", "t"], running=["v"]).collect()
    by_key = {}
    for k, t, v, m in rows:
        by_key.setdefault(k, []).append((t, v, m))
    expect = {}
    for k, items in by_key.items():
        items.sort()
        run = 0
        for i, (t, v, m) in enumerate(items):
            run += v
            prev = items[i - 1] if i else (None, None, None)
            expect[(k, t)] = (i + 1, prev[2], prev[0], run)
    assert len(out) == len(rows)
    for r in out:
        pos, pm, pt, run = expect[(r.k, r.t.astimezone(dt.timezone.utc))]
        assert r._pos == pos
        assert r._prev_m == pm
        assert (r._prev_t.astimezone(dt.timezone.utc) if r._prev_t else None) == pt
        assert r._run_v == run


def test_value_at_rank_is_exact(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "b", None]), rnd.randrange(-50, 50)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "g string, x int")
    got = {r.g: (r.n, r.med) for r in value_at_rank(df, ["g"], "x", F.ceil(F.col("n") / 2), "med").collect()}
    for g in {"a", "b", None}:
        xs = sorted(x for gg, x in rows if gg == g)
        assert got[g] == (len(xs), xs[math.ceil(len(xs) / 2) - 1])
