"""Skew-safe ordered scans within groups.

Questions such as "which attempt came before this one?" or "what is this
order's number for its customer?" are usually answered with a window
``PARTITION BY key ORDER BY time``.  That sends every row of a key to one
task, and a hot key -- the provider's probe order, a guest-checkout account --
can hold a large share of the data.

:func:`ordered_scan` answers them with bounded groups instead:

1. rows are cut into (key, time bucket) groups, e.g. one day of one order id,
   and numbered / lagged inside each group;
2. a per-(key, bucket) summary (row count, last row, running sums) is small --
   one row per bucket, so its size is bounded by the time span, not the data --
   and a window over it gives each bucket its offset and its predecessor;
3. joining the summary back on (key, bucket) completes position, previous row
   and running sums for every row.

No group ever holds more than one bucket of one key, and nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86400


def day_bucket(ts: str | Column) -> Column:
    """Bucket an instant into its UTC day number (a cheap, monotone bucket)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_seconds(c) / DAY_SECONDS)


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    bucket: Column,
    carry: Sequence[str] = (),
    running: Sequence[str] = (),
    position: str = "_pos",
    prev_prefix: str = "_prev_",
    run_prefix: str = "_run_",
    totals: bool = False,
) -> DataFrame:
    """Add per-key position, previous-row values and running sums.

    ``keys`` must be non-NULL (an empty list scans the whole frame, with
    the per-bucket summary as the only unpartitioned window) and ``order_cols`` must order the rows of a key
    strictly (ties would make "previous" ambiguous).  ``bucket`` must be
    non-decreasing along ``order_cols`` within a key.

    Adds ``position`` (1-based rank in the key), ``prev_prefix + c`` for each
    column in ``carry`` (NULL for a key's first row) and ``run_prefix + c`` for
    each numeric column in ``running`` (inclusive running sum).  With
    ``totals`` also ``_all_<c>``, the key's grand total of each running column,
    taken from the bucket summary.
    """
    b = "_bucket"
    part = [*keys, b]
    d = df.withColumn(b, bucket)
    w = Window.partitionBy(*part).orderBy(*order_cols)
    d = d.withColumn("_rn", F.row_number().over(w))
    carried = F.struct(*[F.col(c) for c in carry]) if carry else F.lit(None)
    if carry:
        d = d.withColumn("_lag", F.lag(carried).over(w))
    inclusive = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for c in running:
        d = d.withColumn(f"_in_{c}", F.sum(c).over(inclusive))

    # Per (key, bucket): row count (greatest row number), the last row's carried
    # values and the running columns' totals.  The aggregation reads only the
    # key, order and carried columns, so its extra pass over the input is narrow.
    aggs = [F.max("_rn").alias("_n")]
    if carry:
        aggs.append(F.max(F.struct(F.col("_rn"), carried.alias("_c"))).alias("_last"))
    aggs += [F.max(F.struct(F.col("_rn"), F.col(f"_in_{c}").alias("_v"))).getField("_v").alias(f"_tot_{c}") for c in running]
    summary = d.groupBy(*part).agg(*aggs)
    # One row per (key, bucket): bounded by the time span, not by the rows.
    wb = Window.partitionBy(*keys).orderBy(b) if keys else Window.orderBy(b)
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    sel = [*part, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")]
    if carry:
        sel.append(F.lag("_last").over(wb).getField("_c").alias("_prev_last"))
    sel += [F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in running]
    if totals:
        whole = Window.partitionBy(*keys) if keys else Window.partitionBy()
        sel += [F.sum(f"_tot_{c}").over(whole).alias(f"_all_{c}") for c in running]
    summary = summary.select(*sel)

    out = d.join(summary, on=part, how="inner").withColumn(position, F.col("_offset") + F.col("_rn"))
    for c in carry:
        out = out.withColumn(
            prev_prefix + c,
            F.when(F.col("_rn") == 1, F.col("_prev_last").getField(c)).otherwise(F.col("_lag").getField(c)),
        )
    for c in running:
        out = out.withColumn(run_prefix + c, F.col(f"_off_{c}") + F.col(f"_in_{c}"))
    drop = ["_bucket", "_rn", "_offset", *[f"_in_{c}" for c in running], *[f"_off_{c}" for c in running]]
    if carry:
        drop += ["_lag", "_prev_last"]
    return out.drop(*drop)
