"""From crawled documents to token ids: the corpus operators run one after another.

Each stage takes the documents its predecessor kept and returns those it keeps, with the
same columns; the last returns token ids.  Between stages the rows are written as Parquet, so a
stage begins by removing what the stages before it saved on their way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import bpe, mixing, quality_model, quality_rules, queries, simhash
from orderlens.llm.corpus import keep_saved, read_table, remove_saved, save


def drop_rule_failures(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and come from a source that does."""
    keep_saved()
    return quality_rules.keep_good(docs, "source")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents the quality classifier takes for good; it learns from the labelled documents of the folder."""
    remove_saved(docs)
    return quality_model.keep_good(docs, "text", queries.quality_sample(spark, sf_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    remove_saved(docs)
    return simhash.keep_one_of_each(docs, "doc_id", "text", shingle=4, max_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages of the documents, drawn so that the sources reach their target weights."""
    remove_saved(docs)
    return mixing.mixed_texts(docs, "doc_id", "source", "text").withColumn("n_chars", F.length("text").cast("long"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every passage, as little-endian 32-bit integers."""
    remove_saved(docs)
    coded = docs.select("doc_id", "source", bpe.encode(F.col("text"), queries.tokenizer_file()).alias("token_ids"))
    return coded.withColumn("n_tokens", bpe.token_count(F.col("token_ids")))


STAGES = [
    ("quality rules", drop_rule_failures),
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
