"""Sums over the time before each row, for keys of any size.

A window ``PARTITION BY key ORDER BY time`` sends all rows of a key to one task, and a payment method or a
guest account can hold a large share of the data.  The keys that do are therefore cut into hours, and what
the hours before add is summed up apart, from one row an hour.

A frame of the last so many days is not summed up again for each row, whose cost would grow with the square
of the rows in it.  It is the difference of two running sums: up to the row, and up to the frame's begin.  For a key cut
into hours the begin lies in another hour, so there a row's values are taken off again when it leaves the frame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from orderlens.operators.sequence import DAY_SECONDS

SPAN_SECONDS = 3600


def frequent(df: DataFrame, key: str) -> Column:
    """Whether ``key`` seems to hold a hundredth of the rows or more; true for NULL.

    Judged by a sample: this only tells :func:`running_before` which keys to cut up, and never changes its result.
    """
    found = df.select(key).dropna().sample(0.01, seed=1).freqItems([key], 0.01).first()[0]
    return F.col(key).isNull() | F.col(key).isin(found or [])


def running_before(
    rows: DataFrame, history: DataFrame, key: str, at: str, values: Sequence[str], days: int | None = None, spread: Column | None = None, latest: str | None = None
) -> DataFrame:
    """``rows`` with each of ``values`` replaced by its sum over the key's earlier rows, at most ``days`` days back.

    ``at`` holds whole epoch seconds.  Rows of the same second do not count for each other; a row exactly
    ``days`` days back does.  ``history`` holds the same rows before anything was added to them, and is read for
    ``key``, ``at`` and ``values`` alone.  Keys for which ``spread`` is true (all by default) are cut into hours; a NULL
    key must be among these, and gets no meaningful sums: give a structure that holds the key where NULL is one like any other.
    ``latest`` names a new column for the time of the latest earlier row, however far back.
    """
    hour = F.floor(F.col(at) / SPAN_SECONDS)
    span = hour if spread is None else F.when(spread, hour)
    # Rows are sorted by the first of these, so it is the one with more values.
    part = ["_span", key] if spread is None else [key, "_span"]
    events = rows.withColumn("_left", F.lit(False))
    cut = history.select(key, at, *values).withColumn("_span", span).where(F.col("_span").isNotNull() & F.col(key).isNotNull())
    if days is not None:
        left = cut.select(key, (F.col(at) + days * DAY_SECONDS).alias(at), *[(-F.col(v)).alias(v) for v in values], F.lit(True).alias("_left"))
        events = events.unionByName(left, allowMissingColumns=True)

    def earlier(window: WindowSpec, reach: int | None) -> dict[str, Column]:
        """The sums over the rows before, at most ``reach`` back."""
        total = lambda v, end: F.coalesce(F.sum(v).over(window.rangeBetween(Window.unboundedPreceding, end)), F.lit(0))
        return {v: total(v, -1) - total(v, -1 - reach) if reach else total(v, -1) for v in values}

    kept = [c for c in rows.columns if c not in values]
    in_span = Window.partitionBy(*part).orderBy(at)
    # No frame begins in the hour of its row, so without whole keys there is nothing to take off.
    inside = earlier(in_span, days * DAY_SECONDS if days and spread is not None else None)
    hours = Window.partitionBy(key).orderBy("_span")
    before = earlier(hours, days * DAY_SECONDS // SPAN_SECONDS if days else None)
    totals = {v: F.sum(v) for v in values}
    if latest:
        totals[latest] = F.max(at)
        inside[latest] = F.max(at).over(in_span.rangeBetween(Window.unboundedPreceding, -1))
        before[latest] = F.max(latest).over(hours.rangeBetween(Window.unboundedPreceding, -1))
    inside = events.withColumn("_span", span).select(*kept, "_span", "_left", *[c.alias(name) for name, c in inside.items()]).where("NOT _left")
    offsets = cut.groupBy(key, "_span").agg(*[c.alias(name) for name, c in totals.items()])
    offsets = offsets.select(F.col(key).alias("_of"), F.col("_span").alias("_from"), *[c.alias(f"_before_{name}") for name, c in before.items()])
    both = inside.join(offsets, (F.col(key) == F.col("_of")) & (F.col("_span") == F.col("_from")), "left")
    sums = [(F.col(v) + F.coalesce(f"_before_{v}", F.lit(0))).alias(v) for v in values]
    return both.select(*kept, *sums, *([F.coalesce(latest, f"_before_{latest}").alias(latest)] if latest else []))


def sums_before(df: DataFrame, keys: Sequence[str], at: str, values: Sequence[str], days: int) -> DataFrame:
    """Per key and time, the sums of ``values`` over the key's earlier rows, at most ``days`` days back.

    As :func:`running_before`, but with NULL keys like any other, and one row for each (keys, ``at``).
    """
    rows = df.select(F.struct(*keys).alias("_key"), at, *values)
    return running_before(rows, rows, "_key", at, values, days).select("_key.*", at, *values).distinct()
