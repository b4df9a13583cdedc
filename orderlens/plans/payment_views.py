"""Attempt-level analytics over the payment feed.

Rates and volumes are single aggregations.  Questions about the order of an
id's attempts (sessions, bursts, switches, first attempts) avoid windows over
a whole id: they first collapse attempts to distinct (id, time) points with a
map-side combined aggregation and then use the bucketed scans of
:mod:`orderlens.operators.sequence`, so a hot id is spread over its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.predicates import is_approved, is_declined, is_declined_legitimate
from orderlens.functions.timeutil import hours_between, parse_feed_time, seconds_between, utc_date
from orderlens.operators.columns import timed_payments
from orderlens.operators.sequence import day_bucket, ordered_scan
from orderlens.operators.stats import value_at_rank

SESSION_GAP_SECONDS = 30 * 60
BURST_SECONDS = 60 * 60
BURST_MIN_DECLINES = 5
LATE_LIMIT_HOURS = 24.0


def _count_if(c):
    return F.count_if(F.coalesce(c, F.lit(False)))


def decline_rate_by_method(payments: DataFrame) -> DataFrame:
    """Per method spelling: attempts, declines, approvals, unknowns and decline rate."""
    g = payments.groupBy("forma_pagamento").agg(
        F.count(F.lit(1)).alias("tentativas"),
        _count_if(is_declined()).alias("recusadas"),
        _count_if(is_approved()).alias("aprovadas"),
        F.count_if(F.col("status").isNull()).alias("sem_status"),
    )
    decided = F.col("recusadas") + F.col("aprovadas")
    return g.withColumn("taxa_recusa", F.when(decided > 0, F.col("recusadas") / decided))


def fraud_rate_by_method(payments: DataFrame) -> DataFrame:
    """Per method spelling: assessed attempts, fraud flags, fraud rate, mean score."""
    flag = F.col("avaliacao_fraude.fraude")
    g = payments.groupBy("forma_pagamento").agg(
        F.count(flag).alias("avaliadas"),
        _count_if(flag).alias("fraudes"),
        F.avg("avaliacao_fraude.score").alias("score_medio"),
    )
    return g.select(
        "forma_pagamento",
        "avaliadas",
        "fraudes",
        F.when(F.col("avaliadas") > 0, F.col("fraudes") / F.col("avaliadas")).alias("taxa_fraude"),
        "score_medio",
    )


def attempts_per_order_histogram(payments: DataFrame) -> DataFrame:
    """How many order ids have 1, 2, 3, ... attempts (NULL ids left out)."""
    per = payments.where(F.col("id_pedido").isNotNull()).groupBy("id_pedido").agg(F.count(F.lit(1)).alias("tentativas"))
    return per.groupBy("tentativas").agg(F.count(F.lit(1)).alias("pedidos"))


def fraud_score_disagreement(payments: DataFrame) -> DataFrame:
    """Attempts whose fraud flag contradicts the risk score.

    ``legitimo_score_alto``: judged legitimate with score >= 0.8;
    ``fraude_score_baixo``: flagged with score < 0.2.
    """
    fraude = F.col("avaliacao_fraude.fraude")
    score = F.col("avaliacao_fraude.score")
    tipo = (
        F.when(~fraude & (score >= 0.8), F.lit("legitimo_score_alto"))
        .when(fraude & (score < 0.2), F.lit("fraude_score_baixo"))
    )
    return payments.select(
        "id_pedido",
        "forma_pagamento",
        "status",
        "data_processamento",
        fraude.alias("fraude"),
        score.alias("score"),
        tipo.alias("tipo"),
    ).where(F.col("tipo").isNotNull())


def daily_payment_volume(payments: DataFrame) -> DataFrame:
    """Per UTC processing day and method: approvals, declines, approved amount."""
    t = timed_payments(payments, need_id=False)
    return t.groupBy(utc_date("processado_em").alias("dia"), "forma_pagamento").agg(
        _count_if(is_approved()).alias("aprovadas"),
        _count_if(is_declined()).alias("recusadas"),
        F.sum(F.when(is_approved(), F.col("valor_pagamento"))).alias("valor_aprovado"),
    )


def running_approved_amount(payments: DataFrame) -> DataFrame:
    """Approved amount per UTC day and its running total over all earlier days.

    The running window runs over the per-day aggregate -- one row per calendar
    day, a few hundred per year -- never over attempts.
    """
    t = timed_payments(payments, need_id=False).where(is_approved())
    per_day = t.groupBy(utc_date("processado_em").alias("dia")).agg(
        F.coalesce(F.sum("valor_pagamento"), F.lit(0.0)).alias("valor_dia")
    )
    w = Window.orderBy("dia").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("acumulado", F.sum("valor_dia").over(w))


def payment_outcome_per_order(payments: DataFrame) -> DataFrame:
    """Per order id: attempts, approvals, declines, first/last time, ended approved."""
    t = parse_feed_time("data_processamento")
    return (
        payments.where(F.col("id_pedido").isNotNull())
        .groupBy("id_pedido")
        .agg(
            F.count(F.lit(1)).alias("tentativas"),
            _count_if(is_approved()).alias("aprovadas"),
            _count_if(is_declined()).alias("recusadas"),
            F.min(t).alias("primeira"),
            F.max(t).alias("ultima"),
            F.coalesce(F.bool_or(F.coalesce(is_approved(), F.lit(False))), F.lit(False)).alias("aprovado"),
        )
    )


def recovered_orders(payments: DataFrame) -> DataFrame:
    """Order ids with a declined-legitimate attempt and an approved attempt."""
    g = (
        payments.where(F.col("id_pedido").isNotNull())
        .groupBy("id_pedido")
        .agg(
            _count_if(is_declined_legitimate()).alias("recusas_legitimas"),
            _count_if(is_approved()).alias("aprovacoes"),
            F.count(F.lit(1)).alias("tentativas"),
        )
    )
    return g.where((F.col("recusas_legitimas") > 0) & (F.col("aprovacoes") > 0))


def time_to_first_approval(payments: DataFrame) -> DataFrame:
    """For approved order ids: first attempt, first approval and attempts before it.

    Attempts are collapsed to (id, time) points and a bucketed scan keeps the
    running attempt count per id; at the first approved point, the attempts
    strictly before it are that count minus the point's own attempts.  No
    join on the bare id, so a hot id needs no special handling.
    """
    pts = _attempt_points(payments)
    scanned = ordered_scan(pts, ["id_pedido"], ["processado_em"], day_bucket("processado_em"), running=["_k"])
    approved = F.when(F.col("_ok"), F.struct(F.col("processado_em"), (F.col("_run__k") - F.col("_k")).alias("_before")))
    firsts = (
        scanned.groupBy("id_pedido")
        .agg(F.min("processado_em").alias("primeira_tentativa"), F.min(approved).alias("_fa"))
        .where(F.col("_fa").isNotNull())
    )
    return firsts.select(
        "id_pedido",
        "primeira_tentativa",
        F.col("_fa.processado_em").alias("primeira_aprovacao"),
        seconds_between("primeira_tentativa", F.col("_fa.processado_em")).alias("segundos"),
        F.col("_fa._before").alias("tentativas_antes"),
    )


def _attempt_points(payments: DataFrame, where=None) -> DataFrame:
    """Distinct (id, time) points with their attempt counts and approvals."""
    t = timed_payments(payments)
    if where is not None:
        t = t.where(where)
    return t.groupBy("id_pedido", "processado_em").agg(
        F.count(F.lit(1)).alias("_k"),
        F.bool_or(F.coalesce(is_approved(), F.lit(False))).alias("_ok"),
    )


def _gap_starts(pts: DataFrame, gap_seconds: int) -> DataFrame:
    """Flag points with no earlier point of their id within ``gap_seconds``.

    Any such earlier point lies in the point's own gap-sized time bucket or
    the one before, so each bucket is windowed together with a copy of the
    previous bucket's points: groups stay one id and two gaps wide.
    """
    secs = F.unix_seconds("processado_em")
    # Each point once in its own bucket and once, as a look-behind copy, in the next.
    both = (
        pts.withColumn("_s", secs)
        .withColumn("_shift", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("_b", F.floor(F.col("_s") / gap_seconds) + F.col("_shift"))
        .withColumn("_own", F.col("_shift") == 0)
        .drop("_shift")
    )
    w = Window.partitionBy("id_pedido", "_b").orderBy("_s").rangeBetween(-gap_seconds, -1)
    near = both.withColumn("_near", F.count(F.lit(1)).over(w)).where("_own")
    return near.withColumn("_start", F.when(F.col("_near") == 0, 1).otherwise(0)).drop("_s", "_b", "_own", "_near")


def payment_retry_sessions(payments: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Split each id's attempts into sessions at quiet gaps longer than ``gap_seconds``.

    One row per session: ``sessao`` (1, 2, ... in time order), first and last
    attempt time, attempts, and whether any attempt in it was approved.
    Attempts are first collapsed to distinct (id, time) points; a point opens
    a session when no point of its id lies within the gap before it, and
    ``sessao`` is the running count of openings (a bucketed scan per id).
    """
    starts = _gap_starts(_attempt_points(payments), gap_seconds)
    numbered = ordered_scan(
        starts, ["id_pedido"], ["processado_em"], day_bucket("processado_em"), running=["_start"]
    )
    return numbered.groupBy("id_pedido", F.col("_run__start").cast("int").alias("sessao")).agg(
        F.min("processado_em").alias("inicio"),
        F.max("processado_em").alias("fim"),
        F.sum("_k").alias("tentativas"),
        F.bool_or("_ok").alias("aprovada"),
    )


def card_testing_suspects(
    payments: DataFrame, window_seconds: int = BURST_SECONDS, min_declines: int = BURST_MIN_DECLINES
) -> DataFrame:
    """Order ids with at least ``min_declines`` declines within ``window_seconds``.

    For each declined attempt at t, declines of the id in [t, t + window] are
    counted with a range window.  Windows run per (id, window-sized bucket);
    each bucket also sees a copy of the next bucket's points, which is all a
    range starting in it can reach, so a hot id is split into bounded groups
    and no pairs of attempts are formed.
    """
    pts = _attempt_points(payments, is_declined())
    secs = F.unix_seconds("processado_em")
    # Each point once in its own bucket and once, as a look-ahead copy, in the one before.
    both = (
        pts.withColumn("_s", secs)
        .withColumn("_shift", F.explode(F.array(F.lit(0), F.lit(-1))))
        .withColumn("_b", F.floor(F.col("_s") / window_seconds) + F.col("_shift"))
        .withColumn("_own", F.col("_shift") == 0)
        .drop("_shift")
    )
    w = Window.partitionBy("id_pedido", "_b").orderBy("_s").rangeBetween(0, window_seconds)
    counted = both.withColumn("_reach", F.sum("_k").over(w)).where("_own")
    best = counted.groupBy("id_pedido").agg(
        F.max(F.struct(F.col("_reach"), (-F.col("_s")).alias("_neg"), F.col("processado_em"))).alias("_best"),
        F.sum("_k").alias("recusas"),
    )
    return best.where(F.col("_best._reach") >= min_declines).select(
        "id_pedido",
        F.col("_best._reach").alias("pico"),
        F.col("_best.processado_em").alias("inicio"),
        "recusas",
    )


def first_attempt_approval_by_method(payments: DataFrame) -> DataFrame:
    """Per method of orders' first attempts: orders, approved first attempts, rate.

    Ids whose earliest time is shared by several attempts are left out.
    """
    t = timed_payments(payments)
    # Method and status of a point matter only when it holds a single attempt.
    pts = t.groupBy("id_pedido", "processado_em").agg(
        F.count(F.lit(1)).alias("_k"),
        F.min("forma_pagamento").alias("forma_pagamento"),
        F.min("status").alias("status"),
    )
    first = pts.groupBy("id_pedido").agg(F.min(F.struct("processado_em", "_k", "forma_pagamento", "status")).alias("_f"))
    single = first.where(F.col("_f._k") == 1).select(
        F.col("_f.forma_pagamento").alias("forma_pagamento"), F.col("_f.status").alias("status")
    )
    g = single.groupBy("forma_pagamento").agg(
        F.count(F.lit(1)).alias("pedidos"), _count_if(F.col("status")).alias("aprovadas")
    )
    return g.withColumn("taxa", F.col("aprovadas") / F.col("pedidos"))


def method_switch_after_decline(payments: DataFrame) -> DataFrame:
    """Transitions (de -> para) between consecutive attempts after a decline.

    Ids with two attempts at the same time are left out (their order is
    unknown).  ``transicoes`` counts pairs, ``aprovadas`` those whose second
    attempt was approved.  Attempts are collapsed to (id, time) points; the
    bucketed scan carries the previous point's method and status and also
    totals each id's tied points, so tied ids are dropped without a second
    pass over the attempts.
    """
    # Method and status of a point matter only when it holds a single attempt.
    pts = timed_payments(payments).groupBy("id_pedido", "processado_em").agg(
        F.count(F.lit(1)).alias("_k"),
        F.min("forma_pagamento").alias("forma_pagamento"),
        F.min("status").alias("status"),
    )
    pts = pts.withColumn("_tied", (F.col("_k") > 1).cast("long"))
    scanned = ordered_scan(
        pts,
        ["id_pedido"],
        ["processado_em"],
        day_bucket("processado_em"),
        carry=["forma_pagamento", "status"],
        running=["_tied"],
        totals=True,
    )
    pairs = scanned.where(
        (F.col("_all__tied") == 0) & (F.col("_pos") > 1) & (F.col("_prev_status") == F.lit(False))
    )
    return pairs.groupBy(F.col("_prev_forma_pagamento").alias("de"), F.col("forma_pagamento").alias("para")).agg(
        F.count(F.lit(1)).alias("transicoes"), _count_if(F.col("status")).alias("aprovadas")
    )


def chargebacks_by_month(payments: DataFrame) -> DataFrame:
    """Negative payment amounts (chargebacks) per UTC processing month and method.

    Over attempts with a parseable processing time and a negative amount,
    repeats included: ``mes`` (first day of the month), ``forma_pagamento``
    as stored, ``estornos`` = such attempts, ``valor`` = their summed amount
    (negative) and ``pedidos`` = distinct order ids among them.
    """
    t = timed_payments(payments, need_id=False).where(F.col("valor_pagamento") < 0)
    return t.groupBy(F.trunc(utc_date("processado_em"), "month").alias("mes"), "forma_pagamento").agg(
        F.count(F.lit(1)).alias("estornos"),
        F.sum("valor_pagamento").alias("valor"),
        F.countDistinct("id_pedido").alias("pedidos"),
    )


def late_payments(payments: DataFrame, limit_hours: float = LATE_LIMIT_HOURS) -> DataFrame:
    """Attempts that reached the platform more than ``limit_hours`` after processing."""
    t = timed_payments(payments, need_id=False)
    lag = hours_between("processado_em", "recebido_em")
    return t.withColumn("atraso_horas", lag).where(F.col("atraso_horas") > limit_hours)


def payment_delay_by_method(pairs: DataFrame) -> DataFrame:
    """Per method: paired attempts, mean delay and the median delay (seconds).

    ``pairs`` holds ``forma_pagamento`` and ``atraso`` (seconds from order
    creation to processing).  One pass over the per-method delay histogram
    gives the count, the exact sum (for the mean) and the median, the value
    at position ceil(n / 2).
    """
    med = value_at_rank(pairs, ["forma_pagamento"], "atraso", F.ceil(F.col("n") / 2), "mediana", with_sum=True)
    return med.select(
        "forma_pagamento",
        F.col("n").alias("pares"),
        (F.col("total") / F.col("n")).alias("media"),
        F.col("mediana").cast("double").alias("mediana"),
    )
