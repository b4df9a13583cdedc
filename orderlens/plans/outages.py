"""Days on which a payment method was declined far more often than in the weeks before.

The day's decline rate is compared with that of the 28 days before by whole numbers only, so that a
day on the limit is judged alike on every machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.codes import method_code
from orderlens.functions.predicates import is_declined
from orderlens.functions.timeutil import utc_date
from orderlens.operators.columns import timed_payments
from orderlens.operators.versions import dedupe_payments

BASE_DAYS = 28
DEVIATIONS = 3


def is_outlier(declined: str, attempts: str, base_declined: str, base_attempts: str, deviations: int = DEVIATIONS) -> Column:
    """True when the day's declines lie at least ``deviations`` standard deviations above the base rate.

    With r of n attempts declined on the day and R of N before, that is rN > nR and
    (rN - nR)^2 >= deviations^2 * nR(N - R).  The products outgrow 64 bits, so they are decimals of
    38 digits, enough for hundreds of millions of attempts a day.
    """
    r, n, big_r, big_n = (F.col(c).cast("decimal(18,0)") for c in (declined, attempts, base_declined, base_attempts))
    above = (r * big_n - n * big_r).cast("decimal(38,0)")
    chance = (n * big_r).cast("decimal(38,0)") * (big_n - big_r).cast("decimal(19,0)") * F.lit(deviations**2).cast("decimal(3,0)")
    return (above > 0) & (above * above >= chance)


def decline_outage_days(payments: DataFrame) -> DataFrame:
    """Attempts and declines per UTC day and method, those of the 28 days before, and whether the day stands out.

    Copies of a payment count once, also when they spell the method differently.
    """
    named = dedupe_payments(payments.withColumn("forma_pagamento", method_code("forma_pagamento"))).where(F.col("status").isNotNull())
    days = timed_payments(named, need_id=False).groupBy(utc_date("processado_em").alias("dia"), F.col("forma_pagamento").alias("metodo")).agg(
        F.count(F.lit(1)).alias("tentativas"), F.count_if(is_declined()).alias("recusas")
    )
    # One row per day and method; the frame goes by days of the calendar, not by rows.
    before = Window.partitionBy("metodo").orderBy(F.unix_date("dia")).rangeBetween(-BASE_DAYS, -1)
    base = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_base")
    based = days.select("dia", "metodo", "tentativas", "recusas", base("tentativas"), base("recusas"))
    return based.withColumn("alerta", is_outlier("recusas", "tentativas", "recusas_base", "tentativas_base"))
