"""The command-line runner writes a job's answer as Parquet."""

from __future__ import annotations

import os

from orderlens.__main__ import job_names, main


def test_cli_writes_job_output(spark, tiny_folder, scratch):
    assert "declined_legit_report" in job_names()
    out = os.path.join(scratch, "por_estado")
    main(["declined_legit_by_state", tiny_folder, out, "--year", "2025"])
    back = spark.read.parquet(out)
    assert back.columns == ["estado", "linhas", "pedidos", "valor"]
    assert back.count() > 0
