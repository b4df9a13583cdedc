"""The best F1 threshold equals an exhaustive search over made-up scored attempts."""

from __future__ import annotations

import random

from orderlens.plans.models import fraud_score_best_threshold
from tests import fixtures as fx


def _brute(rows):
    labelled = [(s, f) for s, f in rows if s is not None and f is not None]
    best = None
    for t in sorted({s for s, _ in labelled}):
        tp = sum(1 for s, f in labelled if s >= t and f)
        fp = sum(1 for s, f in labelled if s >= t and not f)
        fn = sum(1 for s, f in labelled if s < t and f)
        f1 = 2 * tp / (2 * tp + fp + fn)
        if best is None or f1 > best[1]:
            best = (t, f1, tp, fp, fn)
    return best


def test_threshold_matches_exhaustive_search(spark):
    rnd = random.Random(21)
    rows = []
    for _ in range(1500):
        fraud = rnd.random() < 0.2
        score = round(min(1.0, max(0.0, rnd.gauss(0.7 if fraud else 0.3, 0.2))), 3)
        rows.append((score if rnd.random() > 0.02 else None, fraud if rnd.random() > 0.02 else None))
    frame = fx.payments(spark, [fx.payment(f"o{i}", fraude=f, score=s) for i, (s, f) in enumerate(rows)])
    got = fraud_score_best_threshold(frame).collect()
    t, f1, tp, fp, fn = _brute(rows)
    assert len(got) == 1
    r = got[0]
    assert (r.limiar, r.tp, r.fp, r.fn) == (t, tp, fp, fn)
    assert abs(r.f1 - f1) < 1e-12
    assert abs(r.precisao - tp / (tp + fp)) < 1e-12 and abs(r.revocacao - tp / (tp + fn)) < 1e-12


def test_threshold_without_frauds(spark):
    frame = fx.payments(spark, [fx.payment("a", score=0.5), fx.payment("b", score=0.2)])
    r = fraud_score_best_threshold(frame).collect()[0]
    assert (r.limiar, r.f1, r.tp, r.fp, r.fn) == (0.2, 0.0, 0, 2, 0)
