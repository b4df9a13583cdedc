"""Parquet output with an explicit save mode."""

from __future__ import annotations

from pyspark.sql import DataFrame

SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")


def save_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet files in folder ``path``.

    ``overwrite`` replaces what the folder holds (not atomically: a failed job
    can leave it empty), ``append`` adds files next to earlier ones, ``ignore``
    leaves an existing table untouched, and ``error`` fails when the folder
    already holds data.  An empty frame writes an empty table with its schema.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; use one of {', '.join(SAVE_MODES)}")
    df.write.mode(mode).parquet(path)
