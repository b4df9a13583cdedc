"""Vector codes against all distances, on random vectors with odd ones among them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from orderlens.llm import vector_codes
from orderlens.llm.vector_codes import CodeSettings, Codebooks

HOW = CodeSettings(parts=4, entries=8, rounds=2)


def plain_codes(vectors: np.ndarray, how: CodeSettings):
    """Codes, errors and codebooks by comparing every part with every entry."""
    x = np.floor(how.scale * vectors).astype(np.int64).reshape(len(vectors), how.parts, -1)
    books = x[: how.entries].transpose(1, 0, 2).copy()
    for i in range(how.rounds + 1):
        apart = ((x[:, :, None] - books[None]) ** 2).sum(axis=3)
        code = apart.argmin(axis=2)
        for p in range(how.parts if i < how.rounds else 0):
            for e in np.unique(code[:, p]):
                books[p, e] = x[code[:, p] == e, p].sum(axis=0) // (code[:, p] == e).sum()
    return code, apart.min(axis=2).sum(axis=1), books


def test_search_finds_the_first_of_the_nearest():
    rng = np.random.default_rng(3)
    # Few different values, so that many entries are equal or equally near.
    entries, points = rng.integers(-3, 4, (5, 20, 2)), rng.integers(-4, 5, (400, 5, 2))
    apart = ((points[:, :, None] - entries[None]) ** 2).sum(axis=3)
    found, distance = Codebooks(entries).nearest(points)
    assert (found == apart.argmin(axis=2)).all() and (distance == apart.min(axis=2)).all()


def test_codes_equal_plain_ones_and_odd_vectors_are_left_out(spark):
    vectors = np.random.default_rng(4).normal(0, 0.3, (300, 8)).astype(np.float32)
    vectors[7] = vectors[3]
    rows = [(i, v.tolist(), None if i % 3 == 0 else i % 3, "x") for i, v in enumerate(vectors)]
    odd = [None, [], [1.0] * 7, [1.0] * 12, [None, *[1.0] * 7], [float("nan")] * 8, [float("inf")] * 8, [1e30] * 8]
    rows += [(1000 + i, v, 1, "x") for i, v in enumerate(odd)]
    # Columns named like those of the result.
    table = spark.createDataFrame(rows, "id long, code array<float>, error int, group_error string").repartition(5)
    coded, books = vector_codes.compress(table, "id", "code", "error", HOW)
    code, error, plain = plain_codes(vectors, HOW)
    assert (books == plain).all()
    labels = np.array([i % 3 for i in range(300)])
    want = {(i, bytes(c.astype(np.uint8)).hex(), int(e), int(error[labels == i % 3].sum())) for i, (c, e) in enumerate(zip(code, error))}
    assert {tuple(r) for r in coded.collect()} == want
    back = coded.select("id", vector_codes.decode(F.col("code"), books, HOW).alias("v")).collect()
    assert max(np.abs(np.array(r.v) - vectors[r.id]).max() for r in back) < 1.0


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 4, None), (1, [0.5] * 4, None), (2, [0.0] * 4, 1)], "id long, v array<float>, g int")
    coded, books = vector_codes.compress(table, "id", "v", "g", HOW)
    assert books.shape == (4, 3, 1)
    assert sorted(tuple(r) for r in coded.collect()) == [(1, "00000000", 0, 0), (1, "00000000", 0, 0), (2, "02020202", 0, 0)]
    assert vector_codes.compress(table.limit(0), "id", "v", "g", HOW)[0].count() == 0
