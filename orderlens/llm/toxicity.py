"""Toxicity scores from compression distances.

Two Zstandard dictionaries are made: one of what toxic texts say more often than others, one of
ordinary text.  The toxic one holds beginnings of words, so that it also shortens inflected and
compound forms it has never seen.  A window of the text, one word, is compressed with both.  A window that
the toxic dictionary shortens much more than the ordinary one speaks for toxicity.  How many such windows make a text toxic is calibrated on labelled texts.

Edge cases: a null or empty text has no window and gets the score of a text without any
sign.  Labels that are null are not learnt from; without labels of both kinds every score is
the share of toxic labels.  Repeated rows score alike.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.corpus import private, save
from orderlens.llm.logistic import Logistic, fit_logistic, sigmoid

# Follows every window and stands in both dictionaries: Zstandard finds no match in the last bytes of
# its input and leaves what it cannot shorten as it is, so a short window alone would show no difference.
TAIL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ" * 2
# Stands before every word.  With the shortest match allowed, it keeps word endings and the first
# two letters of an entry from counting as found.
GAP = "  "
SHORTEST_MATCH = 6
# Entries of the toxic dictionary have so many letters.
SHORTEST_ENTRY, LONGEST_ENTRY = 3, 12
# A window counts at each of these shares of its bytes that the toxic dictionary saves.
SAVED = (0.3, 0.4, 0.45, 0.5, 0.55, 0.6, 0.65, 0.7)
FEATURES = [*(f"number_{i}" for i in range(len(SAVED))), *(f"share_{i}" for i in range(len(SAVED))), "length"]
# A Python worker remembers so many words, in some 60 MB; every core of an executor has a worker of its own.
KNOWN_WORDS = 300_000
_WINDOW = re.compile(r"\w+")


@dataclass(frozen=True)
class ToxicityModel:
    """The entries of the two dictionaries, most telling last, and the calibration."""

    toxic: tuple[str, ...]
    ordinary: tuple[str, ...]
    calibration: Logistic | None = None


class Distances:
    """Compares the compressed lengths of windows, remembering those it has seen."""

    def __init__(self, toxic: tuple[str, ...], ordinary: tuple[str, ...]):
        import zstandard

        options = zstandard.ZstdCompressionParameters.from_level(
            3, strategy=zstandard.STRATEGY_BTLAZY2, min_match=SHORTEST_MATCH, write_content_size=False, write_checksum=False, write_dict_id=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS
        )

        def compressor(words: tuple[str, ...]):
            content = zstandard.ZstdCompressionDict(GAP.join(["", *words, TAIL]).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(compression_params=options)
            return zstandard.ZstdCompressor(dict_data=content, compression_params=options).compress

        self.toxic, self.ordinary = compressor(toxic + ordinary), compressor(ordinary)
        self.known: dict[str, float] = {}

    def saved(self, word: str) -> float:
        """Share of a window's bytes that the toxic dictionary saves over the ordinary one."""
        window = GAP.join(["", word, TAIL]).encode()
        return (len(self.ordinary(window)) - len(self.toxic(window))) / (len(word.encode()) + 1)

    def signs(self, text: str) -> list[float]:
        """The features of one whole text."""
        words, known = _WINDOW.findall(text.lower()), self.known
        if len(known) > KNOWN_WORDS:
            known.clear()
        for w in {w for w in words if w not in known}:
            known[w] = self.saved(w)
        found = np.sort([x for x in map(known.__getitem__, words) if x >= SAVED[0]])
        numbers = len(found) - np.searchsorted(found, SAVED)
        return [*np.log1p(numbers), *np.sqrt(numbers / max(len(words), 1)), np.log1p(len(words))]


@lru_cache(maxsize=1)
def distances(toxic: tuple[str, ...], ordinary: tuple[str, ...]) -> Distances:
    """The comparison with these dictionaries, kept until the Python worker meets others."""
    return Distances(toxic, ordinary)


def signs(text: Column, model: ToxicityModel) -> Column:
    """The ``FEATURES`` of each whole text, as a structure."""
    toxic, ordinary = model.toxic, model.ordinary

    def run(texts: pa.Array) -> pa.Array:
        compare = distances(toxic, ordinary)
        rows = np.array([compare.signs(t.as_py() or "") for t in texts], dtype=float).reshape(-1, len(FEATURES))
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], FEATURES)

    return F.arrow_udf(run, ", ".join(f"{f} double" for f in FEATURES))(text)


def telling_beginnings(docs: DataFrame, limit: int = 20_000, least: float = 20.0) -> list[str]:
    """Beginnings of words found in clearly more toxic than ordinary texts, the most telling last.

    A word counts for toxicity once for each word that it follows, however many texts say so:
    the many copies of one toxic text would otherwise make all its words telling.
    ``least`` bounds the likelihood ratio statistic, so that chance finds stay out.  At most
    ``limit`` beginnings are compared; none of those returned begins with another.
    """
    totals = docs.agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")).first()
    a, b = float(totals["a"] or 0), float(totals["b"] or 0)
    if not a or not b:
        return []
    counted = (F.sum("x").alias("x"), F.sum("y").alias("y"))
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"(?U)\w+"), F.lit(0))
    texts = docs.select(F.col("toxic").alias("x"), (1 - F.col("toxic")).alias("y"), words.alias("word")).withColumn("before", F.concat(F.array(F.lit("")), "word"))
    pairs = texts.select("x", "y", F.inline(F.arrays_zip("word", "before"))).filter(F.length("word") >= SHORTEST_ENTRY)
    known = pairs.groupBy("word", "before").agg(F.max("x").alias("x"), F.sum("y").alias("y")).groupBy("word").agg(*counted)
    lengths = F.sequence(F.lit(SHORTEST_ENTRY), F.least(F.length("word"), F.lit(LONGEST_ENTRY)))
    counts = known.select("x", "y", F.explode(F.transform(lengths, lambda n: F.substring("word", F.lit(1), n))).alias("entry")).groupBy("entry").agg(*counted)
    part = lambda seen, share: F.when(seen > 0, seen * F.log(seen / ((F.col("x") + F.col("y")) * share))).otherwise(0)
    ratio = 2 * (part(F.col("x"), a / (a + b)) + part(F.col("y"), b / (a + b)))
    odds = F.log((F.col("x") + 0.5) / (a + 1)) - F.log((F.col("y") + 0.5) / (b + 1))
    found = counts.filter(odds > 1.5).withColumn("g", ratio).filter(F.col("g") > least).orderBy(F.desc("g"), F.desc(F.length("entry")), "entry").limit(limit)
    return _apart([r["entry"] for r in found.select("entry").collect()])[::-1]


def _apart(entries: list[str]) -> list[str]:
    """``entries`` without those that begin like an earlier one, or with which an earlier one begins."""
    kept: dict[str, None] = {}
    begun: set[str] = set()
    for entry in entries:
        beginnings = [entry[:n] for n in range(1, len(entry) + 1)]
        if entry not in begun and not any(x in kept for x in beginnings):
            kept[entry] = None
            begun.update(beginnings)
    return list(kept)


def fit_toxicity(labelled: DataFrame, ordinary_words: int = 10) -> ToxicityModel:
    """Learn from ``labelled`` texts (``text``, ``toxic`` 0 or 1), which the caller bounds; see ``labelled_sample``."""
    rows = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).filter("toxic in (0, 1)")
    sample = save(rows, "toxicity_sample")
    toxic = telling_beginnings(sample)
    words = sample.filter("toxic = 0").select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(?U)\w+"), F.lit(0))).alias("word"))
    usual = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(ordinary_words + len(toxic)).collect()
    ordinary = [r["word"] for r in usual if r["word"] not in set(toxic)][:ordinary_words][::-1]
    model = ToxicityModel(tuple(toxic), tuple(ordinary))
    return ToxicityModel(model.toxic, model.ordinary, fit_logistic(sample.select("toxic", signs(F.col("text"), model).alias("s")).select("toxic", "s.*"), FEATURES, "toxic"))


def toxicity(docs: DataFrame, text_col: str, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``score`` from 0 to 1 and ``predicted`` (1 from ``threshold`` on)."""
    (found,) = private("signs")
    log_odds = model.calibration.log_odds(lambda name: F.col(found)[name])
    return docs.withColumn(found, signs(F.col(text_col), model)).withColumn("score", sigmoid(log_odds)).withColumn("predicted", (F.col("score") >= threshold).cast("int")).drop(found)
