"""Every job runs on empty feeds: answers are empty or totals of nothing, models refuse clearly."""

from __future__ import annotations

import inspect
import os

import pytest

from orderlens import jobs

MODELS = {"fraud_flag_model", "approval_propensity_model", "customer_segments"}
NAMES = sorted(
    n for n, f in inspect.getmembers(jobs, inspect.isfunction) if f.__module__ == jobs.__name__ and not n.startswith("_")
)


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory, tiny_folder):
    folder = str(tmp_path_factory.mktemp("vazio"))
    for t in ("pedidos", "pagamentos", "pedidos_texto", "pagamentos_texto"):
        spark.read.parquet(os.path.join(tiny_folder, f"{t}.parquet")).limit(0).coalesce(1).write.parquet(
            os.path.join(folder, f"{t}.parquet")
        )
    return folder


@pytest.mark.parametrize("name", NAMES)
def test_job_on_empty_feeds(spark, empty_folder, name):
    job = getattr(jobs, name)
    if name in MODELS:
        with pytest.raises(ValueError):
            job(spark, empty_folder)
        return
    rows = job(spark, empty_folder).collect()
    if name == "column_null_profile":
        assert len(rows) == 19 and all(r.linhas == 0 and r.nulos == 0 for r in rows)
    elif name == "declined_legit_state_method_cube":
        assert [tuple(r) for r in rows] == [(None, None, 3, 0, None)]
    else:
        assert rows == []
