"""The filter audit against applying the filters in every order."""

from __future__ import annotations

import re
from itertools import permutations

import pytest

from orderlens.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made-up texts that fail different filters; some are repeated.
LONG = " ".join(f"word{i}" for i in range(120))
TEXTS = [LONG, LONG, LONG + " $", "A B C", "A B C", "", None, " \n", "x " * 150, LONG.upper(), LONG + " é", "short", "short", "short #", LONG.upper()]


def failed(text: str) -> set[str]:
    words = WORD.findall(text)
    found = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
    }
    return {c for c, fails in found.items() if fails}


def applied(docs, labels):
    """One row for each part, order and step, by applying the filters one after the other."""
    fails = {}
    for i, (id_, text, _) in enumerate(docs):
        fails[i] = failed(text or "") | ({"E"} if any((t or "") == (text or "") and other < id_ for other, t, _ in docs) else set())
    rows, shapley = [], {}
    for part in {p or "" for _, _, p in docs}:
        for order in map("".join, permutations("ABCDE")):
            left = [i for i, d in enumerate(docs) if (d[2] or "") == part]
            everyone = list(left)
            for step, c in enumerate(order, 1):
                gone = [i for i in left if c in fails[i]]
                kept = [i for i in left if c not in fails[i]]
                late = [i for i in everyone if c in fails[i] and i not in left]
                alone = [i for i in everyone if fails[i] == {c}]
                lost = [sum(labels.get(docs[i][0], (0, 0))[k] == 1 for i in gone) for k in (0, 1)]
                rows.append((part, order, step, len(kept), len(gone), len(late), len(alone), *lost))
                shapley[part, c] = shapley.get((part, c), 0) + len(gone)
                left = kept
    return {(*r, shapley[r[0], r[1][r[2] - 1]]) for r in rows}


@pytest.mark.parametrize("cells", [filter_audit.MOST_CELLS, 1 << 15])
def test_audit_equals_filters_applied_in_order(spark, monkeypatch, cells):
    monkeypatch.setattr(filter_audit, "MOST_CELLS", cells)
    docs = [(20 - i, t, [None, "en", "de"][i % 3]) for i, t in enumerate(TEXTS)]
    docs.append(docs[3])
    labels = {20: (1, 0), 19: (1, 1), 17: (0, 1), 12: (None, 1), 6: (1, None)}
    # Columns named like those of the result.
    table = spark.createDataFrame([(*d, 1, 2) for d in docs], "id long, hash string, part string, mask int, first int")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "id long, quality int, toxic int")
    result = filter_audit.audit(table, "id", "hash", "part", marks)
    assert {tuple(r) for r in result.collect()} == applied(docs, labels)
    assert result.count() == 3 * 120 * 5


def test_nothing_to_audit(spark):
    nothing = spark.createDataFrame([], "id long, text string, lang string, quality int, toxic int")
    assert filter_audit.audit(nothing, "id", "text", "lang", nothing).count() == 0


def test_sketch_finds_every_repeat_and_clears_most_others(spark):
    table = spark.range(4000).selectExpr("xxhash64(id) as hash", "id")
    test = filter_audit.possible_repeats(table.union(table.filter("id < 50")).select("hash"), 4050)
    found = {r.id for r in table.filter(test(table["hash"])).collect()}
    assert found >= set(range(50)) and len(found) < 600
