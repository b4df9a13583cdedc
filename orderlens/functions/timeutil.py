"""Time expressions that do not depend on the session time zone.

Feed times are UTC instants.  Spark's calendar functions (``year``,
``to_date``, ``date_format``) read an instant in the *session* zone, so the
helpers here derive calendar fields from epoch seconds instead.  Results are
the same whatever ``spark.sql.session.timeZone`` is, and literal bounds stay
plain timestamp constants that Parquet scans can push down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions._cols import ColumnOrName, as_column

# The feeds' time layout: four-digit year, two-digit fields, a capital T, no
# zone and no fraction.  Anything else is not a feed time.
FEED_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss"
FEED_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"

_SECONDS_PER_DAY = 86400


def parse_feed_time(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` text as a UTC instant; NULL otherwise.

    A column that already holds timestamps is returned as it is.

    The shape check rejects fractions, ``Z``, a space for ``T`` and dates
    alone; the strict parser rejects impossible dates such as 30 February.
    Never raises, also under ANSI mode.
    """
    t = as_column(text)
    parsed = F.try_to_timestamp(F.concat(t, F.lit("+0000")), F.lit(FEED_TIME_PATTERN + "Z"))
    # The type is known when the query is planned, so only one branch remains.
    return F.when(F.typeof(t) == "timestamp", t.try_cast("timestamp")).otherwise(F.when(t.rlike(FEED_TIME_SHAPE), parsed))


def time_column(df: DataFrame, name: str) -> Column:
    """Column ``name`` of ``df`` as a time: text is read as feed times, NULL where malformed.

    A column of timestamps is returned untouched, so that filters on it still reach the scan.
    """
    return parse_feed_time(name) if df.schema[name].dataType.typeName() == "string" else F.col(name)


def utc_instant(text: str) -> Column:
    """A timestamp literal for an ISO text read as UTC, e.g. ``2025-01-01T00:00:00``."""
    return F.lit(text + "Z").cast("timestamp")


def _unix_day(ts: Column) -> Column:
    return F.floor(F.unix_seconds(ts) / _SECONDS_PER_DAY).cast("int")


def utc_date(ts: ColumnOrName) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(_unix_day(as_column(ts)))


def utc_year(ts: ColumnOrName) -> Column:
    """The UTC calendar year of an instant, as int."""
    return F.year(utc_date(ts))


def utc_month_start(ts: ColumnOrName) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def year_bounds(year: int) -> tuple[Column, Column]:
    """Half-open ``[year-01-01, (year+1)-01-01)`` bounds as UTC instants."""
    return utc_instant(f"{year:04d}-01-01T00:00:00"), utc_instant(f"{year + 1:04d}-01-01T00:00:00")


def in_utc_year(ts: ColumnOrName, year: int) -> Column:
    """True when the instant lies in the UTC calendar year ``year``.

    Written as a range on the raw column rather than ``year(ts) = y`` so that
    the predicate reaches the Parquet scan as pushed filters.
    """
    lo, hi = year_bounds(year)
    c = as_column(ts)
    return (c >= lo) & (c < hi)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.unix_seconds(as_column(end)) - F.unix_seconds(as_column(start))


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Hours from ``start`` to ``end`` as a double, to the microsecond."""
    return (F.unix_micros(as_column(end)) - F.unix_micros(as_column(start))) / F.lit(3.6e9)


def utc_text(ts: ColumnOrName) -> Column:
    """Render an instant as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    c = as_column(ts)
    secs = F.unix_seconds(c)
    of_day = secs - _unix_day(c).cast("long") * _SECONDS_PER_DAY
    return F.when(
        c.isNotNull(),
        F.format_string(
            "%s %02d:%02d:%02d",
            utc_date(c).cast("string"),
            (of_day / 3600).cast("int"),
            ((of_day % 3600) / 60).cast("int"),
            (of_day % 60).cast("int"),
        ),
    )
