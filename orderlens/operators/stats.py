"""Exact order statistics per group, computed from value histograms.

Exact medians over huge groups are usually taken with ``percentile``, which
keeps every distinct value of a group in one task's memory.  Here a group's
values are first counted per distinct value (a partial, map-side combined
aggregation), then a window over the much smaller histogram accumulates the
counts.  The window holds one row per distinct value of a group, so its size
is bounded by the value domain (seconds of delay, score grid), not the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_at_rank(
    df: DataFrame, groups: Sequence[str], value: str, rank: Column, out: str, with_sum: bool = False
) -> DataFrame:
    """Per group, the value at 1-based position ``rank`` in ascending order.

    ``rank`` is an expression over ``n`` (the group's non-NULL value count),
    e.g. ``F.ceil(F.col("n") / 2)``.  Returns ``groups``, ``n`` and ``out``,
    plus ``total`` (the exact sum of the values) with ``with_sum``, so a mean
    comes from the same pass.  NULL values are ignored.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_k"))
    w_all = Window.partitionBy(*groups)
    w_cum = w_all.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    extra = [F.sum(F.col(value) * F.col("_k")).over(w_all).alias("total")] if with_sum else []
    ranked = hist.select(
        *groups,
        value,
        F.sum("_k").over(w_all).alias("n"),
        F.sum("_k").over(w_cum).alias("_cum"),
        (F.sum("_k").over(w_cum) - F.col("_k")).alias("_before"),
        *extra,
    )
    target = rank
    hit = ranked.where((F.col("_before") < target) & (F.col("_cum") >= target))
    return hit.select(*groups, "n", F.col(value).alias(out), *(["total"] if with_sum else []))
