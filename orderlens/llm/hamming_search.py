"""Exact nearest neighbours among binary codes, by multi-index hashing.

A 64-bit code is cut into segments, and an index lists the codes under the value of each
segment.  A search looks up the values within radius 0, 1, 2, ... of the query's own
segments.  With ``m`` segments, radius ``r`` finds every code within ``m * (r + 1) - 1``
bits, so a query is finished as soon as its k-th verified distance lies within that.

Equal codes are searched once; of each code only the k smallest ids can be in an answer.

Edge cases: rows without an id or a code are neither queries nor answers.  Equal distances
are ordered by id.  A table with fewer than k rows gives them all.  Repeated rows count as
one.  A query that is itself in the table finds itself at distance zero.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlens.llm.corpus import save

BITS = 64


def sign_code(vector: Column, size: int = BITS, seed: int = 1) -> Column:
    """64-bit code of a float vector with ``size`` components; null for any other vector.

    Bit i is one when component i is positive.  Vectors with more than 64 components are
    first projected on 64 fixed random directions; shorter ones leave the upper bits zero.
    """

    def run(vectors: pa.Array) -> pa.Array:
        lengths = np.array([len(v) if v.is_valid else -1 for v in vectors])
        whole = vectors.filter(pa.array(lengths == size))
        values = whole.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
        if size > BITS:
            values = values @ np.random.default_rng(seed).standard_normal((size, BITS))
        bits = np.zeros((len(values), BITS), dtype=np.uint8)
        bits[:, : values.shape[1]] = values > 0
        codes = np.zeros(len(vectors), dtype=np.int64)
        codes[lengths == size] = np.packbits(bits, axis=1, bitorder="little").view(np.int64).ravel()
        return pa.array(codes, mask=lengths != size)

    return F.arrow_udf(run, "long")(vector)


def _segment(code: Column, i: int, width: int) -> Column:
    return F.shiftrightunsigned(code, i * width).bitwiseAND(F.lit((1 << width) - 1))


def _probes(batches: Iterable[pa.RecordBatch], radius: int, segments: int) -> Iterator[pa.RecordBatch]:
    """Every segment value at exactly ``radius`` bits from the queries' own."""
    width = BITS // segments
    masks = np.array([sum(1 << b for b in bits) for bits in combinations(range(width), radius)], dtype=np.int64)
    for batch in batches:
        codes, limits = (c.to_numpy() for c in batch.columns)
        pieces = max(len(codes) * len(masks) >> 20, 1)
        for some, limit in zip(np.array_split(codes, pieces), np.array_split(limits, pieces)):
            for i in range(segments):
                own = (some.view(np.uint64) >> np.uint64(i * width)).astype(np.int64) & ((1 << width) - 1)
                value = (own[:, None] ^ masks).ravel()
                query, within = np.repeat(some, len(masks)), np.repeat(limit, len(masks))
                yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(within), pa.array(np.full(len(value), i, dtype=np.int32)), pa.array(value)], names=["query", "limit", "segment", "value"])


def _first(df: DataFrame, k: int, by: str, *order: str) -> DataFrame:
    """The first ``k`` rows for each value of ``by``, numbered in ``rank``."""
    return df.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order))).filter(F.col("rank") <= k)


def nearest_codes(queries: DataFrame, table: DataFrame, k: int = 10, segments: int = 4) -> DataFrame:
    """The ``k`` rows of ``table`` closest to each of ``queries``; both have ``id`` and ``code``.

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``distance`` in bits.
    """
    width = BITS // segments
    queries = queries.select("id", "code").dropna().distinct()
    members = save(_first(table.select("id", "code").dropna().distinct(), k, "code", "id"), "hamming_members")
    codes = members.groupBy("code").agg(F.min("id").alias("low"), F.count("*").alias("ids"))
    parts = F.explode(F.array(*[F.struct(F.lit(i).alias("segment"), _segment(F.col("code"), i, width).alias("value")) for i in range(segments)]))
    index = save(codes.select("code", "low", "ids", parts.alias("p")).select("code", "low", "ids", "p.*"), "hamming_index")

    # ``limit`` is the k-th verified distance so far: what lies beyond it cannot be an answer.
    pending = save(queries.select(F.col("code").alias("query"), F.lit(BITS).alias("limit")).distinct(), "hamming_queries")
    best: DataFrame | None = None
    finished: list[DataFrame] = []
    for radius in range(width + 1):
        probes = pending.mapInArrow(lambda it, r=radius: _probes(it, r, segments), "query long, limit int, segment int, value long")
        # Spark cannot know how many probes there will be; without the hint it would broadcast them.
        found = probes.join(index.hint("shuffle_hash"), ["segment", "value"])
        # A code may come up in several segments and rounds; it is taken where its segment is closest, the first such.
        apart = [F.bit_count(_segment(F.col("query").bitwiseXOR(F.col("code")), i, width)) for i in range(segments)]
        once = [(F.col("segment") == i) | (apart[i] > radius) | ((apart[i] == radius) & (F.col("segment") < i)) for i in range(segments)]
        distance = F.bit_count(F.col("query").bitwiseXOR(F.col("code")))
        for condition in (*once, distance <= F.col("limit")):
            found = found.filter(condition)
        found = found.select("query", "code", "low", "ids", distance.alias("distance"))
        if best is not None:
            found = found.unionByName(best)
        best = save(_first(found, k, "query", "distance", "low").drop("rank"), "hamming_best")
        covered = segments * (radius + 1) - 1 if radius < width else BITS
        within = F.sum(F.when(F.col("distance") <= covered, F.col("ids")).otherwise(0))
        state = best.groupBy("query").agg(within.alias("n"), F.when(F.sum("ids") >= k, F.max("distance")).otherwise(BITS).alias("limit"))
        done = state.filter((F.col("n") >= k) | F.lit(radius == width)).select("query")
        finished.append(best.join(done, "query", "left_semi"))
        limits = pending.drop("limit").join(state.select("query", "limit"), "query", "left").select("query", F.coalesce("limit", F.lit(BITS)).alias("limit"))
        pending = save(limits.join(done, "query", "left_anti"), "hamming_queries")
        best = best.join(done, "query", "left_anti")
        if pending.isEmpty():
            break
    answers = finished[0]
    for more in finished[1:]:
        answers = answers.unionByName(more)
    ids = answers.select("query", "code", "distance").join(members.select("code", "id"), "code")
    top = _first(ids, k, "query", "distance", "id")
    return queries.select(F.col("id").alias("query_id"), F.col("code").alias("query")).join(top, "query").select("query_id", "rank", "id", "distance")
