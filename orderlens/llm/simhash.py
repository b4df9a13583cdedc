"""Near-duplicate detection with SimHash fingerprints.

A fingerprint has 64 bits; a bit is one when it is set in over half of the hashes of
the text's word shingles.  Texts whose fingerprints differ in few bits are linked, and
linked texts form classes.

Fingerprints are cut into blocks so that any pair within the distance agrees on at
least two blocks.  Each pair of blocks is a bucket key; fingerprints that share a key are
compared.  A bucket returns only enough links to connect what is connected, never all
pairs, and a bucket with very many fingerprints is spread over several tasks, each of
which compares two parts of it.

Edge cases: null and empty texts have fingerprint zero, which links like any other; a text
with fewer words than a shingle is one shingle.  Rows without an id take part and get the
class of their fingerprint; a class of only such rows has a null ``component_id``.  Repeated
rows are returned as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.corpus import private, save

SEED = 42
# Fingerprints of one bucket that a task compares at a time.
PART = 16_384
_LANES = np.arange(8, dtype=np.int64) * 256
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_POWERS = np.uint64(1) << np.arange(64, dtype=np.uint64)


def text_fingerprint(text: bytes | None, shingle: int) -> int:
    """Unsigned 64-bit SimHash of one UTF-8 text."""
    import xxhash

    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype=np.uint64)
    # Count the values of each of the eight bytes, then the bits of those values.
    byte_counts = np.zeros(8 * 256, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        lanes = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8) + _LANES
        byte_counts += np.bincount(lanes.ravel(), minlength=8 * 256)
    votes = (byte_counts.reshape(8, 256) @ _BITS).ravel()
    return int(_POWERS[2 * votes > len(hashes)].sum(dtype=np.uint64))


def fingerprints(docs: DataFrame, text_col: str, shingle: int, out_col: str = "fp") -> DataFrame:
    """``docs`` with the fingerprint of each whole text as a signed 64-bit integer."""

    def of(texts: pa.Array) -> pa.Array:
        values = (text_fingerprint(t.as_buffer().to_pybytes() if t.is_valid else None, shingle) for t in texts)
        return pa.array(np.fromiter(values, dtype=np.uint64, count=len(texts)).view(np.int64))

    return docs.withColumn(out_col, F.arrow_udf(of, "long")(F.col(text_col).cast("string")))


def block_masks(max_bits: int) -> list[int]:
    """Bit masks such that two fingerprints within ``max_bits`` agree on one of them whole.

    64 bits are cut into ``max_bits + 2`` blocks; at most ``max_bits`` of them can differ,
    so at least two agree.
    """
    cuts = np.linspace(0, 64, max_bits + 3).round().astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(cuts, cuts[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >= 1 << 63 else x


def spanning_links(fps: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within ``max_bits`` that connect the distinct ``fps`` as all such links would.

    Grows one class at a time: what is close to a member joins and is not looked at
    again, so a dense bucket takes few comparisons.
    """
    rest = fps
    while len(rest) > 1:
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            one = front.pop()
            near = np.bitwise_count(rest ^ one) <= max_bits
            if near.any():
                found, rest = rest[near], rest[~near]
                front.extend(found)
                yield np.full(len(found), one), found


def _bucket_links(batches: Iterable[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links of each bucket; rows come sorted by bucket, and the last one waits for the next batch."""

    def links(bucket: np.ndarray, fps: np.ndarray) -> pa.RecordBatch:
        pairs: list[tuple[np.ndarray, np.ndarray]] = []
        starts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1]))) if len(bucket) else np.array([], dtype=int)
        sizes = np.diff(np.append(starts, len(bucket)))
        for n in np.unique(sizes[(sizes > 1) & (sizes <= 8)]):  # small buckets of one size are compared together
            rows = fps[starts[sizes == n][:, None] + np.arange(n)]
            for i, j in combinations(range(n), 2):
                near = np.bitwise_count(rows[:, i] ^ rows[:, j]) <= max_bits
                pairs.append((rows[near, i], rows[near, j]))
        for s, n in zip(starts[sizes > 8], sizes[sizes > 8]):
            pairs.extend(spanning_links(fps[s : s + n], max_bits))
        a, b = (np.concatenate([p[k] for p in pairs] or [fps[:0]]).view(np.int64) for k in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    # Bits are counted on unsigned numbers: numpy counts those of the absolute value.
    held = [np.array([], dtype=np.int64), np.array([], dtype=np.uint64)]
    for batch in batches:
        new = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
        held = [np.concatenate(pair) for pair in zip(held, new)]
        if len(held[0]):
            whole = int(np.searchsorted(held[0], held[0][-1]))
            yield links(held[0][:whole], held[1][:whole])
            held = [h[whole:] for h in held]
    yield links(*held)


def fingerprint_links(distinct: DataFrame, max_bits: int, part: int = PART) -> DataFrame:
    """Links ``a``, ``b`` between the distinct fingerprints ``fp``, enough to connect all classes."""
    masks = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(_signed(m)).alias("m")) for i, m in enumerate(block_masks(max_bits))])
    keyed = distinct.select("fp", F.explode(masks).alias("k")).select("fp", F.xxhash64("k.i", F.col("fp").bitwiseAND(F.col("k.m"))).alias("key"))
    # A crowded bucket is cut into parts, and every two parts meet in one task.
    crowded = keyed.groupBy("key").count().filter(F.col("count") > part).select("key", F.ceil(F.col("count") / part * 1.25).cast("int").alias("parts"))
    mine = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    meets = F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda o: F.least(mine, o) * F.col("parts") + F.greatest(mine, o)))
    placed = keyed.join(crowded, "key", "left").select(F.explode(meets).alias("meet"), "key", "fp")
    placed = placed.select(F.when(F.col("meet") == 0, F.col("key")).otherwise(F.xxhash64("key", "meet")).alias("bucket"), "fp")
    # Two buckets whose 64-bit keys collide are compared as one, which adds no false link.
    return placed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(lambda it: _bucket_links(it, max_bits), "a long, b long")


def classify_fingerprints(rows: DataFrame, max_bits: int) -> DataFrame:
    """``fp``, ``component`` (one fingerprint of the class) and ``component_id`` (smallest id in the class)."""
    distinct = save(rows.groupBy("fp").agg(F.min("id").alias("low")), "simhash_distinct")
    linked = connected_components(fingerprint_links(distinct, max_bits))
    member = save(distinct.join(linked, distinct["fp"] == linked["node"], "left").select("fp", "low", F.coalesce("component", "fp").alias("component")), "simhash_classes")
    return member.join(member.groupBy("component").agg(F.min("low").alias("component_id")), "component").drop("low")


def near_duplicate_classes(docs: DataFrame, id_col: str, text_col: str, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The id of each document with its ``fingerprint`` (hex) and ``component_id``, the smallest id reachable over links."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = save(fingerprints(texts, "text", shingle).select("id", "fp"), "simhash")
    classes = classify_fingerprints(rows, max_bits)
    return rows.join(classes, "fp").select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str, text_col: str, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row left of each near-duplicate class, the one with the smallest id."""
    row, fp = private("row", "fp")
    marked = save(fingerprints(docs, text_col, shingle, fp).withColumn(row, F.monotonically_increasing_id()), "simhash_rows")
    rows = marked.select(F.col(id_col).alias("id"), F.col(fp).alias("fp"), F.col(row).alias("row"))
    members = rows.join(classify_fingerprints(rows, max_bits), "fp")
    first = members.groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", "row"))["row"].alias(row))
    return marked.join(first.select(row), row, "left_semi").select(docs.columns)
