"""Mix text sources to target weights, in fixed-length blocks of words.

Every source is one stream of words, its documents in a fixed pseudorandom order, cut
into blocks of equal length.  The output is made of shards with a fixed number of
slots.  The number of slots of each source is fixed for all shards together and dealt out to
them at random; a source's slots are numbered through all shards and mapped to its blocks by a pseudorandom permutation, so
blocks come in random order and none comes twice before all have come once.  Slots and
blocks are then joined by block number.  Everything follows from ``seed``, so reruns agree.

Edge cases: documents without words take part in no block.  A null source is a source of
its own, last in order.  Repeated rows each count.  Null ids are kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlens.llm.corpus import WORD, private, save, word_count

# Parts in which the documents of a source are numbered side by side.
BUCKETS = 4096


@dataclass(frozen=True)
class Mix:
    """What to mix: weights repeat over the sources in order of their names."""

    weights: tuple[float, ...] = (3.0, 1.0, 2.0)
    share: float = 1.5
    max_repeats: int = 2
    block_words: int = 128
    shard_slots: int = 8192
    seed: int = 7


def share_out(sizes: list[int], weights: list[float], total: float, limit: float) -> list[float]:
    """Split ``total`` by weight; no share exceeds ``limit`` times its size, the excess is split again."""
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), total
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit >= limit * sizes[i]}
        for i in full or open_:
            targets[i] = float(limit * sizes[i] if full else weights[i] * unit)
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def source_targets(docs: DataFrame, mix: Mix) -> DataFrame:
    """One row per source of ``docs`` (``source``, ``size``): its order, size and target in words.

    The driver holds one small row per source, as many as there are collections to mix.
    """
    found = docs.groupBy("source").agg(F.sum("size").alias("source_size")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["source_size"] for r in found]
    weights = [mix.weights[i % len(mix.weights)] for i in range(len(sizes))]
    targets = share_out(sizes, weights, mix.share * sum(sizes), mix.max_repeats)
    rows = [(i, r["source"], r["source_size"], t) for i, (r, t) in enumerate(zip(found, targets))]
    return docs.sparkSession.createDataFrame(rows, "source_no int, source string, source_size long, target double")


def place(docs: DataFrame) -> DataFrame:
    """``docs`` (``source_no``, ``order_key``, ``size``) with ``start``, the words before it in its source.

    Documents are summed within buckets and the buckets among themselves, so that no
    task has to go through a whole source.
    """
    bucket = F.pmod(F.xxhash64("order_key"), F.lit(BUCKETS)).cast("int")
    docs = docs.withColumn("bucket", bucket)
    before = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = docs.groupBy("source_no", "bucket").agg(F.sum("size").alias("n")).withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    inside = Window.partitionBy("source_no", "bucket").orderBy("order_key", "size", "row").rowsBetween(Window.unboundedPreceding, -1)
    return docs.withColumn("start", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(offsets, ["source_no", "bucket"]).withColumn("start", F.col("start") + F.col("offset")).drop("bucket", "offset")


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where a pseudorandom permutation of ``range(size)``, chosen by ``key``, puts each ``index``.

    A four-round Feistel network on the smallest even number of bits that holds
    ``size``; what lands outside the range goes through it again.
    """
    half = max((int(size - 1).bit_length() + 1) // 2, 1)
    low = np.uint64((1 << half) - 1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        a, b = out[todo] >> np.uint64(half), out[todo] & low
        for turn in range(4):
            with np.errstate(over="ignore"):
                mixed = (b + np.uint64((key * 4 + turn + 1) * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
                mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
            a, b = b, a ^ ((mixed ^ (mixed >> np.uint64(29))) & low)
        out[todo] = (a << np.uint64(half)) | b
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def slot_totals(quota: np.ndarray) -> np.ndarray:
    """The whole numbers closest to ``quota`` that add up to its rounded sum."""
    totals = np.floor(quota).astype(np.int64)
    missing = int(round(quota.sum())) - int(totals.sum())
    totals[np.argsort(totals - quota, kind="stable")[:missing]] += 1
    return totals


def deal(totals: np.ndarray, slots: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """How many slots of each source are in ``shard``, and how many in the shards before it.

    A shard gets the whole part of each source's even share.  What is left of ``totals`` is
    dealt out at random by halving the range of shards again and again, so the numbers of a
    shard follow from the seed alone and those of all shards add up to ``totals``.
    """
    total = int(totals.sum())
    last = (total - 1) // slots
    last_size = total - last * slots
    even, even_last = totals * slots // total, totals * last_size // total
    rest, free, before = totals - even * last - even_last, slots - int(even.sum()), even * shard
    low, high = 0, last + 1
    while high - low > 1:
        middle = (low + high) // 2
        left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(rest, free * (middle - low), method="marginals")
        if shard < middle:
            rest, high = left, middle
        else:
            rest, before, low = rest - left, before + left, middle
    return (even_last if shard == last else even) + rest, before


def draw_slots(targets: DataFrame, mix: Mix) -> DataFrame:
    """The slots of all shards: ``shard``, ``slot``, ``source_no`` and the ``block`` that fills it.

    Every source fills as many slots as its target asks for, to the nearest block, which is
    never more than ``max_repeats`` times its blocks.
    """
    spark = targets.sparkSession
    rows = [r for r in targets.collect() if r["source_size"] and r["target"] > 0]
    blocks = {r["source_no"]: -(-r["source_size"] // mix.block_words) for r in rows}
    quota = np.array([r["target"] / r["source_size"] * blocks[r["source_no"]] for r in rows])
    numbers, totals = [r["source_no"] for r in rows], slot_totals(quota)
    total = int(totals.sum())
    if not total:
        return spark.createDataFrame([], "shard long, slot long, source_no int, block long")
    seed, slots = mix.seed, mix.shard_slots

    def counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dealt = [deal(totals, slots, shard, seed) for shard in batch.column(0).to_pylist()]
            shards = np.repeat(batch.column(0).to_numpy(), len(numbers))
            n, first = np.array(dealt, dtype=np.int64).reshape(-1, 2, len(numbers)).transpose(1, 0, 2)
            columns = [pa.array(c.ravel()) for c in (n, first, n.cumsum(axis=1) - n)]
            yield pa.RecordBatch.from_arrays([pa.array(shards), pa.array(numbers * len(dealt), pa.int32()), *columns], names=["shard", "source_no", "n", "first", "offset"])

    def blocks_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, source, n, first, offset in zip(*(c.to_pylist() for c in batch.columns)):
                size = blocks[source]
                drawn = np.arange(first, first + n)
                block = np.empty_like(drawn)
                for turn in np.unique(drawn // size):
                    here = drawn // size == turn
                    block[here] = permuted(drawn[here] % size, size, (seed * 1_000_003 + source) * 64 + int(turn))
                # The sources of a shard take turns at random.
                slot = permuted(np.arange(offset, offset + n), min(slots, total - shard * slots), seed * 1_000_003 + shard)
                same = np.ones_like(slot)
                yield pa.RecordBatch.from_arrays([pa.array(same * shard), pa.array(slot), pa.array((same * source).astype(np.int32)), pa.array(block)], names=["shard", "slot", "source_no", "block"])

    numbered = spark.range(-(-total // slots)).mapInArrow(counts, "shard long, source_no int, n long, first long, offset long").repartition("shard", "source_no")
    return numbered.mapInArrow(blocks_of, "shard long, slot long, source_no int, block long")


def with_pieces(placed: DataFrame, block_words: int) -> DataFrame:
    """One row per document and block it reaches into: ``from_word`` and ``n_words`` in the document, ``place`` in the ``block``."""
    last = F.floor((F.col("start") + F.col("size") - 1) / block_words)
    pieces = placed.filter("size > 0").withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block_words), last)))
    begin = F.greatest(F.col("block") * block_words - F.col("start"), F.lit(0))
    place = F.greatest(F.col("start") - F.col("block") * block_words, F.lit(0))
    return pieces.withColumn("from_word", begin).withColumn("place", place).withColumn("n_words", F.least((F.col("block") + 1) * block_words - F.col("start"), F.col("size")) - begin)


def measured(docs: DataFrame, id_col: str, source_col: str, text_col: str, row: str) -> DataFrame:
    """What the plan needs of each document, with the name of its row number in ``row``."""
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    return docs.select(F.col(row).alias("row"), F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), word_count(F.col(text_col)).alias("size"), key.alias("order_key"))


def plan_mix(sized: DataFrame, mix: Mix = Mix()) -> tuple[DataFrame, DataFrame]:
    """Decide which words fill the slots, from the ``measured`` documents.

    Returns the documents with ``source_size`` and ``target``, and the taken spans:
    ``shard``, ``slot``, ``place`` (words before it in the slot), ``row``, ``from_word``, ``n_words``.
    """
    targets = source_targets(sized, mix)
    docs = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    pieces = with_pieces(place(docs.select("source_no", "order_key", "size", "row")), mix.block_words)
    # Spark cannot know how many slots there will be; without the hint it would broadcast them.
    spans = draw_slots(targets, mix).hint("merge").join(pieces, ["source_no", "block"]).select("shard", "slot", "place", "row", "from_word", "n_words")
    return docs, spans


def taken_words(docs: DataFrame, id_col: str, source_col: str, text_col: str, mix: Mix = Mix()) -> DataFrame:
    """Per document: ``size`` in words, its source's ``source_size`` and ``target``, and the words ``taken`` by the mix."""
    (row,) = private("row")
    sized = save(measured(docs.withColumn(row, F.monotonically_increasing_id()), id_col, source_col, text_col, row), "mixing_sizes")
    docs, spans = plan_mix(sized, mix)
    taken = spans.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return docs.join(taken, "row", "left").select(F.col("id").alias(id_col), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def cut_words(text: bytes, spans: list[dict]) -> list[bytes]:
    """The parts of ``text`` given in words, with the white space between their words."""
    ends = [(m.start(), m.end()) for m in re.finditer(WORD.encode(), text)]
    return [text[ends[s["from_word"]][0] : ends[s["from_word"] + s["n_words"] - 1][1]] for s in spans]


def with_cuts(docs: DataFrame, id_col: str, source_col: str, text_col: str, mix: Mix, *fields: str) -> tuple[DataFrame, str, Column]:
    """The documents the mix takes words of, the name of the column with their spans, and the texts of these spans.

    A span has ``from_word``, ``n_words`` and the ``fields`` of ``plan_mix``.
    """
    row, spans_col = private("row", "spans")
    marked = save(docs.withColumn(row, F.monotonically_increasing_id()), "mixing_rows")
    _, spans = plan_mix(save(measured(marked, id_col, source_col, text_col, row), "mixing_sizes"), mix)
    # A document has at most max_repeats spans for each of its blocks.
    per_row = spans.groupBy(F.col("row").alias(row)).agg(F.collect_list(F.struct("from_word", "n_words", *fields)).alias(spans_col))

    def cut(texts: pa.Array, taken: pa.Array) -> pa.Array:
        return pa.array([cut_words(t.as_buffer().to_pybytes(), s.as_py()) for t, s in zip(texts, taken)], pa.list_(pa.binary())).cast(pa.list_(pa.string()))

    return marked.join(per_row, row), spans_col, F.arrow_udf(cut, "array<string>")(F.col(text_col), F.col(spans_col))


def mixed_texts(docs: DataFrame, id_col: str, source_col: str, text_col: str, mix: Mix = Mix()) -> DataFrame:
    """The mix as rows like those of ``docs``: one for each span a slot takes, ``text_col`` cut to it.

    A document taken twice gives two rows.  The other columns are those of the document.
    """
    taken, _, cuts = with_cuts(docs, id_col, source_col, text_col, mix)
    return taken.withColumn(text_col, F.explode(cuts)).select(docs.columns)


def mixed_blocks(docs: DataFrame, id_col: str, source_col: str, text_col: str, mix: Mix = Mix()) -> DataFrame:
    """The mix as blocks of ``mix.block_words`` words: ``shard``, ``slot`` (from 0 in each shard), ``source``, ``text``.

    A line break stands between documents.  The last block of a source may be shorter.
    """
    taken, spans, cuts = with_cuts(docs, id_col, source_col, text_col, mix, "shard", "slot", "place")
    pieces = taken.select(F.col(source_col).cast("string").alias("source"), F.col(spans).alias("spans"), F.posexplode(cuts).alias("at", "text"))
    placed = pieces.select("source", "text", F.col("spans")[F.col("at")].alias("span")).select("source", "text", "span.shard", "span.slot", "span.place")
    # A block has at most as many pieces as words.
    blocks = placed.groupBy("shard", "slot", "source").agg(F.array_sort(F.collect_list(F.struct("place", "text"))).alias("pieces"))
    return blocks.select("shard", "slot", "source", F.array_join("pieces.text", "\n").alias("text"))
