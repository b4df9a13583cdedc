"""Approximate queries stay inside their error bounds; models learn something."""

from __future__ import annotations

import math
import os

import pytest

from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.operators.versions import current_orders
from orderlens.plans.report import declined_legit_rows
from orderlens.functions.money import order_total
from orderlens.sources import tables
from tests.conftest import data_root


ODD = "odd"


@pytest.fixture(params=["sf0.01", ODD])
def any_folder(request):
    return os.path.join(data_root(), request.param)


def test_approx_distinct_customers_within_5_percent(spark, any_folder):
    small_folder = any_folder
    got = {r.UF: r.clientes for r in jobs.approx_distinct_customers_by_state(spark, small_folder).collect()}
    exact = {
        r.UF: r.n
        for r in tables.orders(spark, small_folder).groupBy("UF").agg(F.countDistinct("ID_CLIENTE").alias("n")).collect()
    }
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_approx_daily_paid_orders_within_5_percent(spark, small_folder):
    got = {r.dia: r.pedidos for r in jobs.approx_daily_paid_orders(spark, small_folder).collect()}
    from orderlens.operators.columns import timed_payments
    from orderlens.functions.timeutil import utc_date

    t = timed_payments(tables.payments(spark, small_folder)).where(F.col("status"))
    exact = {r.dia: r.n for r in t.groupBy(utc_date("processado_em").alias("dia")).agg(F.countDistinct("id_pedido").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - n) <= 0.05 * n for d, n in exact.items())


def _rank_ok(values, v, q, n):
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    target = math.ceil(q * n)
    return v in values and lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_score_quantiles_ranks(spark, any_folder):
    small_folder = any_folder
    rows = jobs.approx_fraud_score_quantiles(spark, small_folder).collect()
    p = tables.payments(spark, small_folder).where(F.col("avaliacao_fraude.score").isNotNull())
    groups = {}
    for r in p.select("forma_pagamento", "avaliacao_fraude.score").collect():
        groups.setdefault(r[0], []).append(r[1])
    assert {r.forma_pagamento for r in rows} == set(groups)
    for r in rows:
        vals = groups[r.forma_pagamento]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q, r.n)


def test_approx_median_total_ranks(spark, any_folder):
    small_folder = any_folder
    rows = jobs.approx_median_order_total_by_state(spark, small_folder).collect()
    cur = current_orders(tables.orders(spark, small_folder)).select("UF", order_total().alias("t")).where("t IS NOT NULL")
    groups = {}
    for r in cur.collect():
        groups.setdefault(r.UF, []).append(r.t)
    assert {r.UF for r in rows} == set(groups)
    for r in rows:
        assert r.n == len(groups[r.UF]) and _rank_ok(groups[r.UF], r.mediana, 0.5, r.n)


def test_top_products_are_heavy_hitters(spark, any_folder):
    small_folder = any_folder
    got = {r.PRODUTO: r.linhas for r in jobs.approx_top_products_declined_legit(spark, small_folder).collect()}
    from orderlens.plans.report_views import with_order_fields

    dated = tables.orders(spark, small_folder).where("DATA_CRIACAO is not null")
    exact = {
        r.PRODUTO: r.c
        for r in with_order_fields(dated, tables.payments(spark, small_folder), ["PRODUTO"])
        .groupBy("PRODUTO").agg(F.count(F.lit(1)).alias("c")).collect()
    }
    n = sum(exact.values())
    counts = sorted(exact.values(), reverse=True)
    twentieth = counts[min(19, len(counts) - 1)]
    assert len(got) == min(20, len(exact))
    for p, c in got.items():
        assert abs(c - exact[p]) <= 0.001 * n and exact[p] >= twentieth - 0.002 * n
    for p, c in exact.items():
        if c > twentieth + 0.002 * n:
            assert p in got


def _auc(pairs):
    pos = sorted(p for p, y in pairs if y)
    neg = sorted(p for p, y in pairs if not y)
    import bisect

    wins = sum(bisect.bisect_left(neg, p) + 0.5 * (bisect.bisect_right(neg, p) - bisect.bisect_left(neg, p)) for p in pos)
    return wins / (len(pos) * len(neg))


def test_fraud_flag_model_auc(spark, small_folder):
    out = jobs.fraud_flag_model(spark, small_folder)
    rows = out.collect()
    assert rows and all(0.0 <= r.probabilidade <= 1.0 for r in rows)
    assert _auc([(r.probabilidade, r.fraude) for r in rows]) >= 0.8


def test_approval_model_beats_chance(spark, small_folder):
    rows = jobs.approval_propensity_model(spark, small_folder).collect()
    assert rows and all(0.0 <= r.probabilidade_aprovacao <= 1.0 for r in rows)
    assert _auc([(r.probabilidade_aprovacao, r.status) for r in rows]) > 0.55


def test_customer_segments_cover_every_customer(spark, small_folder):
    seg = jobs.customer_segments(spark, small_folder)
    customers = current_orders(tables.orders(spark, small_folder)).where("ID_CLIENTE IS NOT NULL").select("ID_CLIENTE").distinct().count()
    assert seg.count() == customers == seg.select("ID_CLIENTE").distinct().count()
    assert seg.select("segmento").distinct().count() > 1


def test_customer_segments_are_compact(spark, small_folder):
    # k-means should leave much less spread inside segments than around the overall mean.
    import numpy as np

    pdf = jobs.customer_segments(spark, small_folder).toPandas()
    x = np.column_stack(
        [
            np.log1p(pdf["valor"].clip(lower=0)),
            np.log1p(pdf["pedidos"]),
            np.log1p(pdf["recusas_legitimas"]),
            pdf["share_pix"],
            pdf["share_cartao"],
            pdf["share_boleto"],
            pdf["taxa_recusa"],
        ]
    ).astype(float)
    x = (x - x.mean(axis=0)) / np.where(x.std(axis=0) > 0, x.std(axis=0), 1.0)
    total = ((x - x.mean(axis=0)) ** 2).sum()
    within = sum(((x[pdf["segmento"] == k] - x[pdf["segmento"] == k].mean(axis=0)) ** 2).sum() for k in pdf["segmento"].unique())
    assert within < 0.7 * total
