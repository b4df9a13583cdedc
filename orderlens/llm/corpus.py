"""Shared pieces of the corpus operators: words, tables and intermediate results."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.runtime import remove_folder, work_folder

# A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"


# Folders that ``save`` made in this process and that ``remove_saved`` may remove.
_saved: list[str] = []


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def save(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only the tasks it was running.
    """
    path = work_folder(df.sparkSession, name)
    _saved.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_saved() -> None:
    """Let ``remove_saved`` leave alone what was saved up to now; for the start of a job of several stages."""
    _saved.clear()


def remove_saved(needed: DataFrame) -> None:
    """Remove the intermediate results saved since ``keep_saved``, but those that ``needed`` reads.

    For jobs of several stages, once the output of a stage is written.
    """
    files = needed.inputFiles()
    for path in list(_saved):
        mark = path.rsplit("/", 1)[-1]
        if not any(mark in f for f in files):
            remove_folder(needed.sparkSession, path)
            _saved.remove(path)


def labelled_sample(docs: DataFrame, id_col: str, text_col: str, labels: DataFrame, rows: int = 20_000) -> DataFrame:
    """``text`` and labels of at most ``rows`` documents, a fixed sample of ``labels`` (``id`` and others) to learn from.

    The ids are drawn from the labels, so that no other text leaves its task.
    """
    drawn = labels.distinct().orderBy(F.xxhash64("id"), *labels.columns).limit(rows)
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    # A broadcast of ``rows`` ids at most.
    return texts.join(F.broadcast(drawn), F.col("_id") == F.col("id")).drop("_id", "id")


def private(*names: str) -> list[str]:
    """Column names that no input table has, for working columns."""
    mark = uuid.uuid4().hex[:8]
    return [f"_{name}_{mark}" for name in names]


def word_count(text: Column) -> Column:
    """Number of words in ``text`` (0 for null)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
