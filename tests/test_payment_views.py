"""Attempt-order analytics checked against brute-force Python on made-up attempts."""

from __future__ import annotations

import datetime as dt
import random

from orderlens.plans.payment_views import (
    card_testing_suspects,
    method_switch_after_decline,
    payment_retry_sessions,
)
from tests import fixtures as fx

BASE = dt.datetime(2025, 3, 1)


def _attempts(seed=11, n=1500):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        oid = "HOT" if rnd.random() < 0.3 else f"O{rnd.randrange(30)}"
        t = BASE + dt.timedelta(seconds=rnd.choice([rnd.randrange(0, 5 * 86400), rnd.randrange(0, 6000)]))
        out.append((oid, t, rnd.random() < 0.3, rnd.choice(["PIX", "BOLETO", "pix", None])))
    # exact 30-minute and 60-minute gaps, bad times and NULL ids
    out += [("EDGE", BASE, False, "PIX"), ("EDGE", BASE + dt.timedelta(minutes=30), False, "PIX"),
            ("EDGE", BASE + dt.timedelta(minutes=60, seconds=1), True, "PIX")]
    return out


def _frame(spark, attempts, bad=()):
    rows = [fx.payment(o, status=s, method=m, when=t.strftime("%Y-%m-%dT%H:%M:%S")) for o, t, s, m in attempts]
    rows += [fx.payment(o, when=w) for o, w in bad]
    return fx.payments(spark, rows)


BAD = [("HOT", "2025-03-01T00:00:00Z"), (None, "2025-03-01T00:00:00"), ("O1", "2025-02-30T00:00:00")]


def _by_id(attempts):
    g = {}
    for o, t, s, m in attempts:
        g.setdefault(o, []).append((t, s, m))
    for v in g.values():
        v.sort(key=lambda x: x[0])
    return g


def test_retry_sessions(spark):
    att = _attempts()
    got = {(r.id_pedido, r.sessao): (r.inicio, r.fim, r.tentativas, r.aprovada) for r in payment_retry_sessions(_frame(spark, att, BAD)).collect()}
    expect = {}
    for o, items in _by_id(att).items():
        s, prev = 0, None
        for t, st, _ in items:
            if prev is None or (t - prev).total_seconds() > 1800:
                s += 1
                expect[(o, s)] = [t, t, 0, False]
            e = expect[(o, s)]
            e[1] = t
            e[2] += 1
            e[3] = e[3] or st
            prev = t
    assert set(got) == set(expect)
    for k, (a, b, n, ok) in expect.items():
        g = got[k]
        assert (g[0].replace(tzinfo=None), g[1].replace(tzinfo=None), g[2], g[3]) == (a, b, n, ok)
    assert got[("EDGE", 1)][2] == 2 and got[("EDGE", 2)][2] == 1


def test_card_testing(spark):
    att = _attempts(seed=12, n=3000)
    got = {r.id_pedido: (r.pico, r.inicio.replace(tzinfo=None), r.recusas) for r in card_testing_suspects(_frame(spark, att, BAD)).collect()}
    expect = {}
    for o, items in _by_id(att).items():
        declined = [t for t, s, _ in items if s is False]
        best, start = 0, None
        for t in declined:
            c = sum(1 for u in declined if t <= u <= t + dt.timedelta(minutes=60))
            if c > best:
                best, start = c, t
        if best >= 5:
            expect[o] = (best, start, len(declined))
    assert got == expect


def test_method_switch(spark):
    att = _attempts(seed=13)
    att.append(("TIE", BASE, False, "PIX"))
    att.append(("TIE", BASE, True, "BOLETO"))
    got = {(r.de, r.para): (r.transicoes, r.aprovadas) for r in method_switch_after_decline(_frame(spark, att, BAD)).collect()}
    expect = {}
    for o, items in _by_id(att).items():
        if len({t for t, _, _ in items}) < len(items):
            continue
        for (t0, s0, m0), (t1, s1, m1) in zip(items, items[1:]):
            if s0 is False:
                e = expect.setdefault((m0, m1), [0, 0])
                e[0] += 1
                e[1] += 1 if s1 else 0
    assert got == {k: tuple(v) for k, v in expect.items()}
