"""How text filters interact: what each removes in every order in which they can be applied.

Filters that look at one text alone give a document a mask, one bit for each filter that it
fails.  Counts of equal masks add up, so all orders are worked out from one small table
of counts, without applying a filter twice.

Whether a text repeats an earlier one needs other documents.  A counting Bloom sketch
clears most texts of that first: every text adds to two counters, partial
counts are merged, and a text with a counter at one has no copy.  Only the other texts
are shuffled, whole, to find the smallest id of each.  The sketch grows with the number of documents
up to ``MOST_CELLS``; beyond that it clears fewer texts, and the result stays the same.

Edge cases: a null text is an empty one, and a null part is the empty string.  Rows that share an
id do not count as copies of each other.  Missing labels are neither good nor toxic.
No documents give no rows.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.corpus import SPACES, save

# Counters for each document, and at most; one bit of each goes to the executors, 128 MB in all.
CELLS_PER_DOCUMENT = 8
MOST_CELLS = 1 << 30
# Cells in one bitmap of Spark's bitmap functions.
BITMAP = 1 << 15

Failure = Callable[[Column], Column]


def few_words(least: int = 100) -> Failure:
    """Fails texts with fewer words."""
    return lambda text: F.size(words(text)) < least


def repetitive(percent: int = 80) -> Failure:
    """Fails texts in which fewer than ``percent`` of 100 words are different words."""
    return lambda text: F.size(F.array_distinct(words(text))) * 100 < F.size(words(text)) * percent


def shouting(percent: int = 10) -> Failure:
    """Fails texts with more than ``percent`` of 100 characters in A to Z."""
    return lambda text: F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.length(text) * percent


def symbols(signs: str = "#$%&*|") -> Failure:
    """Fails texts with any of ``signs``."""
    return lambda text: F.length(F.translate(text, signs, "")) < F.length(text)


def words(text: Column) -> Column:
    """The words of ``text``."""
    return F.array_remove(F.split(text, SPACES), "")


TEXT_FILTERS: dict[str, Failure] = {"A": few_words(), "B": repetitive(), "C": shouting(), "D": symbols()}
# The letter of the filter against repeated texts.
REPEATED = "E"


def possible_repeats(hashes: DataFrame, rows: int) -> Callable[[Column], Column]:
    """A test of text hashes that is true for every text found twice in ``hashes`` (``hash``), and few others.

    ``rows`` is about the number of hashes.
    """
    cells = min(max(1 << (CELLS_PER_DOCUMENT * rows).bit_length(), BITMAP), MOST_CELLS)
    places = F.array(F.col("hash").bitwiseAND(cells - 1), F.shiftrightunsigned("hash", 34).bitwiseAND(cells - 1))
    counters = hashes.select(F.explode(places).alias("cell")).groupBy("cell").count()
    # Spark numbers the bits of its bitmaps from one.
    crowded = counters.filter("count > 1").select((F.col("cell") + 1).alias("cell"))
    maps = crowded.groupBy(F.bitmap_bucket_number("cell").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits"))
    sketch = np.zeros(cells // 8, dtype=np.uint8)
    for part, bits in maps.collect():  # at most MOST_CELLS bits
        at = (part - 1) * BITMAP // 8
        sketch[at : at + len(bits)] = np.frombuffer(bits, dtype=np.uint8)

    def test(values: pa.Array) -> pa.Array:
        found = values.to_numpy(zero_copy_only=False).view(np.uint64)
        hit = np.ones(len(found), dtype=bool)
        for cell in (found & np.uint64(cells - 1), (found >> np.uint64(34)) & np.uint64(cells - 1)):
            hit &= (sketch[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return pa.array(hit)

    return F.arrow_udf(test, "boolean")


def failure_masks(docs: DataFrame, id_col: str, text_col: str, part_col: str, filters: dict[str, Failure]) -> DataFrame:
    """``id``, ``part`` and ``mask`` of every document; the mask's last bit marks repeated texts."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    whole = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), text.alias("text"))
    bits = sum((F.when(fails(F.col("text")), 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    masks = save(whole.select("id", "part", bits.alias("mask"), F.xxhash64("text").alias("hash")), "filter_masks")
    maybe = possible_repeats(masks.select("hash"), masks.count())
    first = whole.select("id", "text", F.xxhash64("text").alias("hash")).filter(maybe(F.col("hash"))).groupBy("text", "hash").agg(F.min("id").alias("id"))
    first = save(first.select("id", "hash", F.lit(True).alias("first")), "filter_first_copies")
    repeated = maybe(F.col("hash")) & F.col("first").isNull()
    joined = masks.join(first, ["id", "hash"], "left")
    return joined.select("id", "part", F.when(repeated, F.col("mask") + (1 << len(filters))).otherwise(F.col("mask")).alias("mask"))


def all_orders(counts: DataFrame, letters: str) -> DataFrame:
    """Every order of the filters, step by step, from ``counts`` (``part``, ``mask``, ``n``, ``good``, ``toxic``)."""
    bit = {c: 1 << i for i, c in enumerate(letters)}
    orders = ["".join(p) for p in permutations(letters)]
    size = len(letters)
    # For each order and step, the filters applied before as a mask.
    before = [sum(bit[c] for c in order[:i]) for order in orders for i in range(size)]
    steps = counts.select("*", F.posexplode(F.lit(before)).alias("at", "before"))
    steps = steps.withColumn("filter_order", F.element_at(F.lit(orders), (F.floor(F.col("at") / size) + 1).cast("int"))).withColumn("step", F.col("at") % size + 1)
    own = F.element_at(F.lit(list(bit.values())), F.instr(F.lit(letters), F.col("letter")))
    steps = steps.withColumn("letter", F.substring("filter_order", F.col("step"), F.lit(1))).withColumn("own", own)
    fails, gone = F.col("mask").bitwiseAND(F.col("own")) != 0, F.col("mask").bitwiseAND(F.col("before")) != 0
    total = lambda when, of="n": F.sum(F.when(when, F.col(of)).otherwise(0))
    summed = steps.groupBy("part", "filter_order", "step", "letter").agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(F.col("mask") == F.col("own")).alias("unique_fails"),
        total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"),
    )
    # As many rows as there are orders for each part and filter.
    return summed.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "letter"))).drop("letter")


def audit(
    docs: DataFrame, id_col: str, text_col: str, part_col: str, labels: DataFrame, filters: dict[str, Failure] = TEXT_FILTERS
) -> DataFrame:
    """What each filter removes, in every part and every order of ``filters`` and the one against repeated texts.

    ``labels`` (``id``, ``quality``, ``toxic``) tells which losses matter.  One row for each part,
    ``filter_order`` and ``step``: documents ``kept`` after the step, ``removed`` by it, failing it but
    removed before (``redundant``), failing this filter alone (``unique_fails``), good and toxic ones
    removed by it, and ``shapley``, what its filter removes in all orders together.
    """
    marks = labels.groupBy("id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    marked = failure_masks(docs, id_col, text_col, part_col, filters).join(marks, "id", "left")
    counts = marked.groupBy("part", "mask").agg(F.count("*").alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")])
    return all_orders(counts, "".join(filters) + REPEATED)
