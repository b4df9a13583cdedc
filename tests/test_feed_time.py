"""Feed-time parsing against Python's strict parser on random near-miss texts."""

from __future__ import annotations

import datetime as dt
import random
import re

from orderlens.functions.timeutil import parse_feed_time, utc_date, utc_text, utc_year

SHAPE = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$")


def _py(text):
    if text is None or not SHAPE.match(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None


def _texts(n=600, seed=9):
    # Made-up times: valid ones, impossible dates and hours, and common malformations.
    rnd = random.Random(seed)
    out = [None, "", "N/A", "2025-02-29T00:00:00", "2024-02-29T23:59:59", "2025-12-31T24:00:00"]
    for _ in range(n):
        y, m, d = rnd.randint(1990, 2030), rnd.randint(0, 13), rnd.randint(0, 32)
        h, mi, s = rnd.randint(0, 25), rnd.randint(0, 61), rnd.randint(0, 61)
        base = f"{y:04d}-{m:02d}-{d:02d}T{h:02d}:{mi:02d}:{s:02d}"
        twist = rnd.choice(["", "Z", ".123", " space", "date", "lower", "short"])
        if twist == "Z":
            base += "Z"
        elif twist == ".123":
            base += ".123"
        elif twist == " space":
            base = base.replace("T", " ")
        elif twist == "date":
            base = base[:10]
        elif twist == "lower":
            base = base.replace("T", "t")
        elif twist == "short":
            base = base[:-1]
        out.append(base)
    return out


def test_parse_feed_time_matches_python(spark):
    texts = _texts()
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.p for r in df.select(parse_feed_time("s").alias("p")).collect()]
    for t, g in zip(texts, got):
        want = _py(t)
        assert (g.astimezone(dt.timezone.utc) if g else None) == want, t


def test_calendar_helpers_are_utc(spark):
    texts = [t for t in _texts(seed=10) if _py(t)]
    df = spark.createDataFrame([(t,) for t in texts], "s string").select(parse_feed_time("s").alias("p"))
    rows = df.select("p", utc_date("p").alias("d"), utc_year("p").alias("y"), utc_text("p").alias("x")).collect()
    for r in rows:
        p = r.p.astimezone(dt.timezone.utc)
        assert (r.d, r.y, r.x) == (p.date(), p.year, p.strftime("%Y-%m-%d %H:%M:%S"))
