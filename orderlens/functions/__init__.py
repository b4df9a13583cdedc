"""Column expressions shared by the operators and plans.

Every helper returns a :class:`pyspark.sql.Column` built from Spark's own
functions, so expressions stay inside whole-stage code generation and nothing
runs row by row in Python.
"""

from orderlens.functions.predicates import (
    is_approved,
    is_declined,
    is_declined_legitimate,
    is_legitimate,
)
from orderlens.functions.timeutil import (
    FEED_TIME_PATTERN,
    hours_between,
    in_utc_year,
    parse_feed_time,
    seconds_between,
    utc_date,
    utc_instant,
    utc_month_start,
    utc_text,
    utc_year,
)
from orderlens.functions.money import as_double, order_total

__all__ = [
    "FEED_TIME_PATTERN",
    "as_double",
    "hours_between",
    "in_utc_year",
    "is_approved",
    "is_declined",
    "is_declined_legitimate",
    "is_legitimate",
    "order_total",
    "parse_feed_time",
    "seconds_between",
    "utc_date",
    "utc_instant",
    "utc_month_start",
    "utc_text",
    "utc_year",
]
