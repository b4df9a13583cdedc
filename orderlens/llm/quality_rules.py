"""Rule-based quality filter with host-level verdicts.

Every document is measured by a few repetition and length rules.  Failures are
counted per host, each host's failure rate is shrunk towards the rate usual among
hosts (a beta prior fitted to the hosts themselves), and documents of hosts whose
shrunk rate is too high are rejected along with those that fail by themselves.

Only built-in column functions are used, so the work stays in the JVM.

Edge cases: a null or empty text has no words and fails.  Documents without a host
share one group.  Repeated rows are judged alike.  Existing columns with the name
of a measure are replaced.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.corpus import SPACES, private, save

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 3
POSITION_BITS = 20


@dataclass(frozen=True)
class RuleLimits:
    """Thresholds of the rules."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_host_failure_rate: float = 0.5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _beside(items: Column, same: Callable[[Column, Column], Column]) -> Column:
    """The elements of a sorted array that are the ``same`` as the one before or after them."""
    return F.filter(items, lambda e, j: F.coalesce(same(e, F.get(items, j - 1)), F.lit(False)) | F.coalesce(same(e, F.get(items, j + 1)), F.lit(False)))


def _union_length(starts: Column) -> Column:
    """Words covered by the three-word windows at the ascending positions ``starts``."""
    steps = F.transform(starts, lambda i, j: F.least(F.lit(WINDOW), F.coalesce(i - F.get(starts, j - 1), F.lit(WINDOW))).cast("long"))
    return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)


def _covered_words(hashes: Column) -> Column:
    """Words inside windows, given by their hashes in text order, that occur more than once.

    Sorting brings equal windows together.  The sort key packs the upper hash bits and
    the position into one integer, which sorts much faster than a pair.  Should two
    different windows share those upper bits, or the text be too long for the position
    bits, whole hashes are sorted instead.
    """
    position = (1 << POSITION_BITS) - 1
    packed = F.sort_array(F.transform(hashes, lambda h, i: h.bitwiseAND(F.lit(~position)).bitwiseOR(i.cast("long"))))
    near = lambda a, b: F.shiftright(a.bitwiseXOR(b), POSITION_BITS) == 0
    at = lambda e: e.bitwiseAND(F.lit(position)).cast("int")

    def from_packed(found: Column) -> Column:
        clash = F.exists(
            F.transform(found, lambda e, j: F.coalesce(near(e, F.get(found, j - 1)) & (F.get(hashes, at(e)) != F.get(hashes, at(F.get(found, j - 1)))), F.lit(False))),
            lambda c: c,
        )
        return F.when(~clash, _let(F.sort_array(F.transform(found, at)), _union_length))

    def from_pairs(pairs: Column) -> Column:
        return _let(F.sort_array(F.transform(_beside(pairs, lambda a, b: a["h"] == b["h"]), lambda e: e["i"])), _union_length)

    fast = F.when(F.size(hashes) <= position, _let(packed, lambda p: _let(_beside(p, near), from_packed)))
    return F.coalesce(fast, _let(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), from_pairs))


def _word_measures(words: Column) -> Column:
    window = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    hashes = F.slice(window, F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(_covered_words(h))).alias("n_repeat_words"),
    )


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the measures of each whole text.

    ``n_words``; ``word_chars``: characters in words; ``n_symbols``: markup-like
    characters; ``n_dup_lines``: lines with a word that equal an earlier line;
    ``n_repeat_words``: words inside three-word windows found more than once in the text.
    """
    (words,) = private("words")
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    out = docs.withColumns(
        {
            words: _let(F.array_remove(F.split(text, SPACES), ""), _word_measures),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
            "n_dup_lines": _let(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("long"),
        }
    )
    return out.withColumns({m: F.col(words)[m] for m in ("n_words", "word_chars", "n_repeat_words")}).drop(words)


def fails_alone(limits: RuleLimits = RuleLimits()) -> Column:
    """True when a measured document is too short or mostly repeats itself."""
    return (F.col("n_words") < limits.min_words) | (100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words"))


def host_failure_rates(judged: DataFrame, host_col: str, failed_col: str = "base_failed") -> DataFrame:
    """Per host: documents, failures and the failure rate shrunk by an empirical beta prior.

    The prior's mean is the overall failure rate.  Its weight, in documents, follows
    from how much host rates differ beyond chance, so a host with few documents
    stays near the mean and a large host keeps its own rate.
    """
    hosts = judged.groupBy(F.col(host_col).alias("host")).agg(F.count("*").alias("n_docs"), F.sum(F.col(failed_col).cast("long")).alias("n_failed"))
    total = hosts.agg(F.sum("n_docs").alias("n"), F.sum("n_failed").alias("x"), F.count("*").alias("hosts"), F.sum(F.col("n_failed") * F.col("n_failed") / F.col("n_docs")).alias("xx")).first()
    n, x = total["n"] or 0, total["x"] or 0
    mean = x / n if n else 0.0
    chance = mean * (1 - mean)
    between = (total["xx"] / n - mean * mean) - chance * total["hosts"] / n if n else 0.0
    weight = min(max(chance / between - 1, 1.0), 1e6) if between > 0 else 1e6
    return hosts.withColumn("failure_rate", (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight))


def judge(docs: DataFrame, host_col: str, text_col: str = "text", keep_text: bool = True, limits: RuleLimits = RuleLimits()) -> DataFrame:
    """``docs`` with measures, ``base_failed``, ``host_failure_rate`` and ``kept``.

    The measured documents are written once to the checkpoint folder, since both the
    host rates and the result need them.  The text of documents that fail is left out
    there (null in the result); with ``keep_text=False`` the column is dropped for all.
    """
    judged = measure(docs, text_col).withColumn("base_failed", fails_alone(limits))
    judged = judged.withColumn(text_col, F.when(~F.col("base_failed"), F.col(text_col))) if keep_text else judged.drop(text_col)
    judged = save(judged.drop("host_failure_rate", "kept"), "quality_rules")
    (host,) = private("host")
    # Saved, so that Spark knows how few hosts there are and need not shuffle the documents.
    rates = save(host_failure_rates(judged, host_col), "host_failure_rates").select(F.col("host").alias(host), F.col("failure_rate").alias("host_failure_rate"))
    return (
        judged.join(rates, F.col(host_col).eqNullSafe(F.col(host)), "left")
        .drop(host)
        .withColumn("kept", ~F.col("base_failed") & (F.col("host_failure_rate") <= limits.max_host_failure_rate))
    )


def keep_good(docs: DataFrame, host_col: str, text_col: str = "text", limits: RuleLimits = RuleLimits()) -> DataFrame:
    """The documents that pass, unchanged."""
    # Working columns get their own names here, and the caller's columns travel in one.
    row, host, text = private("row", "host", "text")
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]) if len(docs.columns) > 1 else F.lit(None)
    judged = judge(docs.select(others.alias(row), F.col(f"`{host_col}`").alias(host), F.col(f"`{text_col}`").alias(text)), host, text, True, limits)
    return judged.filter("kept").select(*[F.col(text if c == text_col else f"`{row}`.`{c}`").alias(c) for c in docs.columns])
