"""Parquet save modes and the accepted/quarantine split."""

from __future__ import annotations

import os

import pytest
from orderlens.sources import tables
from orderlens.sources.sinks import save_table


def test_save_modes(spark, scratch, tiny_folder):
    orders = tables.orders(spark, tiny_folder)
    n = orders.count()
    target = os.path.join(scratch, "t")
    save_table(orders.limit(5), target, "error")
    save_table(orders, target, "overwrite")
    assert spark.read.parquet(target).count() == n
    save_table(orders, target, "append")
    assert spark.read.parquet(target).count() == 2 * n
    save_table(orders.limit(1), target, "ignore")
    assert spark.read.parquet(target).count() == 2 * n
    with pytest.raises(Exception):
        save_table(orders, target, "error")
    assert spark.read.parquet(target).count() == 2 * n
    fresh = os.path.join(scratch, "fresh")
    save_table(orders, fresh, "ignore")
    assert spark.read.parquet(fresh).count() == n
    with pytest.raises(ValueError):
        save_table(orders, target, "merge")


def test_missing_columns_are_named(spark, scratch, tiny_folder):
    from orderlens.sources.tables import payments

    folder = os.path.join(scratch, "dados")
    spark.read.parquet(os.path.join(tiny_folder, "pagamentos.parquet")).drop("status").write.parquet(
        os.path.join(folder, "pagamentos.parquet")
    )
    with pytest.raises(ValueError, match="status"):
        payments(spark, folder)
