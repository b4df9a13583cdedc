"""Payment predicates in SQL three-valued logic.

A payment whose status, fraud assessment or fraud flag is unknown (NULL) is
neither declined nor legitimate: the predicates below evaluate to NULL for it,
and ``DataFrame.where`` drops NULL.  They are never coalesced to false.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions._cols import ColumnOrName, as_column


def is_declined(status: ColumnOrName = "status") -> Column:
    """True when the provider declined the attempt (``status`` is false)."""
    return ~as_column(status)


def is_approved(status: ColumnOrName = "status") -> Column:
    """True when the provider approved the attempt (``status`` is true)."""
    return as_column(status)


def is_legitimate(assessment: ColumnOrName = "avaliacao_fraude") -> Column:
    """True when the fraud check judged the attempt legitimate (``fraude`` is false).

    A NULL assessment struct or a NULL flag yields NULL.
    """
    return ~as_column(assessment).getField("fraude")


def is_declined_legitimate(
    status: ColumnOrName = "status", assessment: ColumnOrName = "avaliacao_fraude"
) -> Column:
    """Declined although judged legitimate: the attempt the report is about."""
    return is_declined(status) & is_legitimate(assessment)


def null_safe_flag(c: Column) -> Column:
    """Turn a three-valued predicate into a plain boolean (NULL -> false)."""
    return F.coalesce(c, F.lit(False))
