"""Quality classifier that weighs a document's own text with the record of its site.

A logistic model judges each text by its form.  Its scores are then averaged per host and,
within a host, per path.  Hierarchical empirical Bayes shrinks these averages: a path towards
its host, a host towards all documents, the more so the fewer documents there are.  What a
document's path says beyond the average is added to the evidence of its text.

Edge cases: null and empty texts have the form of no text and score low once the labels say
so; without labels of both kinds all texts score alike.  Null hosts and null paths are groups of
their own.  Repeated rows each count.  Existing columns named like the results are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.corpus import private, save, word_count
from orderlens.llm.logistic import Logistic, fit_logistic, sigmoid

FEATURES = ["no_words", "log_words", "word_length", "symbols", "upper", "marks", "bars", "digits", "repeated_words"]


@dataclass(frozen=True)
class SiteEvidence:
    """How documents are grouped and what counts as good."""

    host_col: str = "source"
    path_col: str = "lang"
    threshold: float = 0.5


def form(text: Column) -> Column:
    """Measures of a whole text's form, as a structure of ``FEATURES``."""
    text = F.coalesce(text, F.lit(""))
    words, chars = word_count(text), F.greatest(F.length(text), F.lit(1))
    rate = lambda pattern: F.regexp_count(text, F.lit(pattern)) / chars
    distinct = F.size(F.array_distinct(F.split(text, " "))) / F.size(F.split(text, " "))
    values = [(words == 0).cast("double"), F.log1p(words), chars / F.greatest(words, F.lit(1)), rate(r"[#$%&*<>]"), rate(r"\p{Lu}"), rate(r"!"), rate(r"\|"), rate(r"[0-9]"), 1 - distinct]
    # Rates are small numbers whose size matters at the low end.
    scaled = [F.sqrt(v) if name in ("symbols", "upper", "marks", "bars", "digits") else v.cast("double") for name, v in zip(FEATURES, values)]
    return F.struct(*[v.alias(name) for name, v in zip(FEATURES, scaled)])


def fit_form(labelled: DataFrame) -> Logistic:
    """Learn ``quality`` (0 or 1) from ``labelled`` texts (``text``, ``quality``), which the caller bounds."""
    return fit_logistic(labelled.filter("quality in (0, 1)").select("quality", form(F.col("text")).alias("f")).select("quality", "f.*"), FEATURES, "quality")


def shrink(groups: DataFrame, prior: str, out: str) -> DataFrame:
    """``groups`` (``n``, ``good``, ``squares``, a ``prior`` mean) with the posterior mean ``out``.

    The prior's weight in documents comes from comparing how far group means lie from
    their priors with how far chance alone would carry them.
    """
    own = F.col("good") / F.col("n")
    # Spread within groups, and the squared distance of group means from their priors.
    s = groups.agg(
        F.sum(F.col("squares") - F.col("good") * own).alias("within"), F.sum("n").alias("n"), F.count("*").alias("groups"), F.sum(F.col("n") * (own - F.col(prior)) ** 2).alias("apart")
    ).first()
    within = (s["within"] or 0.0) / max((s["n"] or 0) - s["groups"], 1)
    between = ((s["apart"] or 0.0) - s["groups"] * within) / max(s["n"] or 0, 1)
    weight = min(max(within / between, 1.0), 1e6) if between > 0 else 1e6
    return groups.withColumn(out, (F.col("good") + weight * F.col(prior)) / (F.col("n") + weight))


def site_rates(scored: DataFrame) -> tuple[DataFrame, float]:
    """Posterior mean of ``p`` per (``host``, ``path``) as ``host_rate`` and ``path_rate``, and the overall mean."""
    parts = [F.sum("n").alias("n"), F.sum("good").alias("good"), F.sum("squares").alias("squares")]
    paths = save(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("p").alias("good"), F.sum(F.col("p") * F.col("p")).alias("squares")), "quality_sites")
    total = paths.agg(*parts).first()
    mean = total["good"] / total["n"] if total["n"] else 0.5
    hosts = shrink(paths.groupBy("host").agg(*parts).withColumn("mean", F.lit(mean)), "mean", "host_rate")
    hosts = hosts.select(F.col("host").alias("of"), "host_rate")
    return shrink(paths.join(hosts, paths["host"].eqNullSafe(hosts["of"])), "host_rate", "path_rate").select("host", "path", "host_rate", "path_rate"), mean


def score_texts(docs: DataFrame, text_col: str, labelled: DataFrame) -> DataFrame:
    """``docs`` with ``text_score``, the evidence of each text alone."""
    model = fit_form(labelled)
    (found,) = private("form")
    return docs.withColumn(found, form(F.col(text_col))).withColumn("text_score", sigmoid(model.log_odds(lambda name: F.col(found)[name]))).drop(found)


def weigh_sites(scored: DataFrame, how: SiteEvidence = SiteEvidence()) -> DataFrame:
    """Documents with a ``text_score`` with ``host_rate``, ``path_rate``, ``quality_score`` and ``good``."""
    host, path = private("host", "path")
    rates, mean = site_rates(scored.select(F.col(how.host_col).alias("host"), F.col(how.path_col).alias("path"), F.col("text_score").alias("p")))
    rates = save(rates, "quality_rates").select(F.col("host").alias(host), F.col("path").alias(path), "host_rate", "path_rate")
    odds = lambda p: F.log(F.greatest(p, F.lit(1e-6)) / F.greatest(1 - p, F.lit(1e-6)))
    joined = scored.drop("host_rate", "path_rate").join(rates, F.col(how.host_col).eqNullSafe(F.col(host)) & F.col(how.path_col).eqNullSafe(F.col(path))).drop(host, path)
    score = sigmoid(odds(F.col("text_score")) + odds(F.col("path_rate")) - odds(F.lit(float(mean))))
    return joined.withColumn("quality_score", score).withColumn("good", F.col("quality_score") >= how.threshold)


def classify(docs: DataFrame, text_col: str, labelled: DataFrame, how: SiteEvidence = SiteEvidence()) -> DataFrame:
    """``docs`` with ``text_score`` (its text alone), ``host_rate``, ``path_rate``, ``quality_score`` and ``good``."""
    return weigh_sites(score_texts(docs, text_col, labelled), how)


def keep_good(docs: DataFrame, text_col: str, labelled: DataFrame, how: SiteEvidence = SiteEvidence()) -> DataFrame:
    """The documents classified as good, unchanged."""
    # Whole rows travel in one column, so that theirs can have any names.
    (row,) = private("row")
    part = lambda name: f"`{row}`.`{name}`"
    rows = docs.select(F.struct("*").alias(row))
    good = classify(rows, part(text_col), labelled, replace(how, host_col=part(how.host_col), path_col=part(how.path_col))).filter("good")
    return good.select(f"{row}.*")
