"""The declined-legitimate report: values, edge rows, order, plan and file job."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from orderlens.plans.report import declined_legit_report, run_report_job
from orderlens.sources import tables
from tests import fixtures as fx


def explain_text(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_three_row_fixture_with_loose_types(spark):
    # Three made-up payments and orders with looser column types than the feeds:
    # processing time as timestamp, quantity as double, client id as text.
    pays = spark.createDataFrame(
        [
            ("X-17", "PIX", 39.5, False, dt.datetime(2025, 6, 9, 14, 30), (False, 0.31)),
            ("X-18", "BOLETO", 12.0, False, dt.datetime(2025, 6, 9, 15, 0), (True, 0.77)),
            ("X-19", "CARTAO_DEBITO", 8.25, True, dt.datetime(2025, 6, 10), (False, 0.05)),
        ],
        "id_pedido string, forma_pagamento string, valor_pagamento double, status boolean, "
        "data_processamento timestamp, avaliacao_fraude struct<fraude:boolean,score:double>",
    )
    ords = spark.createDataFrame(
        [
            ("X-17", "LUMINARIA", 7.9, 5.0, dt.datetime(2025, 6, 9, 14, 29), "PE", "C-a"),
            ("X-18", "CADERNO", 4.0, 3.0, dt.datetime(2025, 6, 9, 14, 58), "AM", "C-b"),
            ("X-19", "CANETA", 2.75, 3.0, dt.datetime(2025, 6, 9, 23, 59), "RS", "C-a"),
        ],
        "ID_PEDIDO string, PRODUTO string, VALOR_UNITARIO double, QUANTIDADE double, DATA_CRIACAO timestamp, "
        "UF string, ID_CLIENTE string",
    )
    out = declined_legit_report(ords, pays)
    assert out.columns == ["id_pedido", "estado", "forma_pagamento", "valor_total", "data_pedido"]
    rows = out.collect()
    assert [(r.id_pedido, r.estado, r.forma_pagamento, r.valor_total) for r in rows] == [
        ("X-17", "PE", "PIX", 39.5)
    ]


def edge_frames(spark):
    o = [
        fx.order("first", time="2025-01-01 00:00:00"),
        fx.order("last", time="2025-12-31 23:59:59"),
        fx.order("before", time="2024-12-31 23:59:59"),
        fx.order("after", time="2026-01-01 00:00:00"),
        fx.order("no_time", time=None),
        fx.order("approved"),
        fx.order("fraud"),
        fx.order("no_status"),
        fx.order("no_review"),
        fx.order("no_flag"),
        fx.order("unpaid"),
        fx.order(None),
        fx.order("twice"),
        fx.order("recovered"),
        fx.order("no_price", price=None),
        fx.order("inexact", price=0.1, qty=3),
        fx.order("no_state", uf=None),
        fx.order("Case", uf="sp "),
    ]
    p = [
        fx.payment("first"),
        fx.payment("last"),
        fx.payment("before"),
        fx.payment("after"),
        fx.payment("no_time"),
        fx.payment("approved", status=True),
        fx.payment("fraud", fraude=True),
        fx.payment("no_status", status=None),
        fx.payment("no_review", assessment=False),
        fx.payment("no_flag", fraude=None),
        fx.payment("orphan"),
        fx.payment(None),
        fx.payment("twice"),
        fx.payment("twice"),
        fx.payment("recovered"),
        fx.payment("recovered", status=True),
        fx.payment("no_price"),
        fx.payment("inexact"),
        fx.payment("no_state"),
        fx.payment("case"),
        fx.payment("Case", method="pix"),
    ]
    return fx.orders(spark, o), fx.payments(spark, p)


def test_edge_rows(spark):
    o, p = edge_frames(spark)
    rows = declined_legit_report(o, p, 2025).collect()
    ids = sorted(r.id_pedido for r in rows)
    assert ids == sorted(["first", "last", "twice", "twice", "recovered", "no_price", "inexact", "no_state", "Case"])
    by_id = {r.id_pedido: r for r in rows}
    assert by_id["no_price"].valor_total is None
    assert by_id["inexact"].valor_total == 0.30000000000000004
    assert by_id["first"].valor_total == 20.0
    # NULL state sorts first, then binary order: "SP" < "sp " (upper case first).
    assert rows[0].id_pedido == "no_state"
    keys = [(r.estado is not None, r.estado or "", r.forma_pagamento or "", r.data_pedido) for r in rows]
    assert keys == sorted(keys)
    assert rows[-1].id_pedido == "Case"


def test_year_parameter_and_session_zone(spark):
    o, p = edge_frames(spark)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        ids_2024 = [r.id_pedido for r in declined_legit_report(o, p, 2024).collect()]
        ids_2026 = [r.id_pedido for r in declined_legit_report(o, p, 2026).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert ids_2024 == ["before"]
    assert ids_2026 == ["after"]


def test_plan_pushes_year_and_prunes_columns(spark, tiny_folder):
    df = declined_legit_report(tables.orders(spark, tiny_folder), tables.payments(spark, tiny_folder))
    plan = explain_text(df)
    assert "GreaterThanOrEqual(DATA_CRIACAO" in plan and "LessThan(DATA_CRIACAO" in plan
    assert "Not(EqualTo(status,true))" in plan
    assert "struct<fraude:boolean>" in plan
    assert "PRODUTO" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def _stage(root, name, text, gz=True):
    import gzip

    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    if gz:
        with gzip.open(path, "wt", encoding="utf-8") as f:
            f.write(text)
    else:
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)


def test_report_job_reads_globs_and_writes_sorted_parts(spark, scratch):
    # Made-up delivery: two order files, two payment files and stray files the globs skip.
    header = "ID;PROD;PRECO;QTD;DATA;UF;CLI\n"
    _stage(scratch, "entrada/pedidos/a.csv.gz", header + "A1;x;10.0;1;2025-03-01T10:00:00;SP;1\nA2;y;5;2;2025-03-02T10:00:00;RJ;2\n")
    _stage(scratch, "entrada/pedidos/b.csv.gz", header + 'B1;"p;q";1,5;1;2025-03-03T10:00:00;AC;3\nB2;z;3;2.0;2025-03-04T10:00:00;MG;4\n')
    _stage(scratch, "entrada/pedidos/c.csv.gz.tmp", header + "C1;x;1;1;2025-03-01T10:00:00;SP;1\n")
    line = '{{"id_pedido": "{}", "forma_pagamento": "{}", "status": false, "avaliacao_fraude": {{"fraude": false}}}}\n'
    _stage(scratch, "entrada/pagamentos/a.json.gz", line.format("A1", "PIX") + line.format("A2", "BOLETO"))
    _stage(scratch, "entrada/pagamentos/b.json.gz", line.format("B1", "PIX") + "[" + line.format("B2", "PIX").strip() + "]\n")
    _stage(scratch, "entrada/pagamentos/m.json", line.format("C1", "PIX"), gz=False)
    out = os.path.join(scratch, "out")
    run_report_job(
        spark, f"{scratch}/entrada/pedidos/*.csv.gz", f"{scratch}/entrada/pagamentos/*.json.gz", out, year=2025
    )
    back = spark.read.parquet(out)
    assert back.columns == ["id_pedido", "estado", "forma_pagamento", "valor_total", "data_pedido"]
    got = {(r.id_pedido, r.estado, r.valor_total) for r in back.collect()}
    assert got == {("A1", "SP", 10.0), ("A2", "RJ", 10.0), ("B1", "AC", None), ("B2", "MG", None)}
    ordered = []
    for part in sorted(glob.glob(os.path.join(out, "part-*.parquet"))):
        ordered += [r.estado for r in spark.read.parquet(part).collect()]
    assert ordered == sorted(ordered)
    # A second run replaces the earlier output instead of adding to it.
    run_report_job(
        spark, f"{scratch}/entrada/pedidos/*.csv.gz", f"{scratch}/entrada/pagamentos/*.json.gz", out, year=2025
    )
    assert spark.read.parquet(out).count() == 4


def test_report_job_fails_on_empty_glob_without_writing(spark, scratch):
    out = os.path.join(scratch, "out")
    with pytest.raises(Exception):
        run_report_job(spark, f"{scratch}/nada/*.csv.gz", f"{scratch}/nada/*.json.gz", out)
    assert not os.path.exists(out)


def test_empty_report_keeps_schema(spark, scratch):
    o, p = edge_frames(spark)
    out = os.path.join(scratch, "empty")
    declined_legit_report(o, p.where(F.lit(False)), 2025).write.parquet(out)
    back = spark.read.parquet(out)
    assert back.count() == 0
    assert back.columns == ["id_pedido", "estado", "forma_pagamento", "valor_total", "data_pedido"]


def test_report_accepts_wall_clock_times(spark):
    # Order times without a zone (TIMESTAMP_NTZ) are read as UTC wall clock.
    o, p = edge_frames(spark)
    ntz = o.withColumn("DATA_CRIACAO", F.col("DATA_CRIACAO").cast("timestamp_ntz"))
    out = declined_legit_report(ntz, p, 2025)
    assert dict(out.dtypes)["data_pedido"] == "timestamp"
    assert sorted(r.id_pedido for r in out.collect()) == sorted(r.id_pedido for r in declined_legit_report(o, p, 2025).collect())


def test_ordered_queries_never_window_a_whole_key(spark, tiny_folder):
    # A window partitioned by an order id or customer alone, ordered by time,
    # would put a hot key's rows in one task; the bucketed scans avoid that.
    import re

    from orderlens import jobs

    whole_key = re.compile(
        r"windowspecdefinition\((id_pedido|ID_PEDIDO|ID_CLIENTE)#\d+L?, (processado_em|DATA_CRIACAO|recebido_em|_t)#"
    )
    for name in (
        "payment_retry_sessions",
        "method_switch_after_decline",
        "customer_order_sequence",
        "order_correction_history",
        "card_testing_suspects",
        "payment_delay_by_method",
        "time_to_first_approval",
    ):
        plan = explain_text(getattr(jobs, name)(spark, tiny_folder))
        assert "windowspecdefinition" in plan, name
        assert not whole_key.search(plan), name


def test_readers_can_fail_fast(spark, scratch):
    from orderlens.sources.files import read_orders, read_payments

    # A made-up delivery with a truncated JSON line and a short CSV line.
    _stage(scratch, "p/a.json.gz", '{"id_pedido": "A", "status": true}\n{"id_pedido": "B", "sta\n')
    _stage(scratch, "o/a.csv.gz", "h\nA;x;1;1;2025-01-01T00:00:00;SP;1\nB;x\n")
    assert read_payments(spark, f"{scratch}/p/*.json.gz").count() == 2
    assert read_orders(spark, f"{scratch}/o/*.csv.gz").count() == 2
    with pytest.raises(Exception):
        read_payments(spark, f"{scratch}/p/*.json.gz", mode="FAILFAST").collect()
    with pytest.raises(Exception):
        read_orders(spark, f"{scratch}/o/*.csv.gz", mode="FAILFAST").collect()


def test_creation_times_may_be_text(spark):
    from orderlens.operators.filters import filter_order_year
    from tests.fixtures import order, orders, payment, payments

    times = ["2025-01-01T00:00:00", "2025-12-31T23:59:59", "2026-01-01T00:00:00", "2025-02-30T00:00:00", "2025-05-05", "soon", "", None]
    rows = spark.createDataFrame([(str(i), t) for i, t in enumerate(times)], "id string, t string")
    shop = orders(spark, [order(str(i)) for i in range(len(times))]).drop("DATA_CRIACAO")
    shop = shop.join(rows, shop["ID_PEDIDO"] == rows["id"]).drop("id").withColumnRenamed("t", "DATA_CRIACAO")
    assert sorted(r["ID_PEDIDO"] for r in filter_order_year(shop, 2025).collect()) == ["0", "1"]
    found = declined_legit_report(shop, payments(spark, [payment(str(i)) for i in range(len(times))]), 2025)
    assert found.schema["data_pedido"].dataType.typeName() == "timestamp"
    assert [(r["id_pedido"], r["data_pedido"].timestamp()) for r in found.collect()] == [("0", 1735689600.0), ("1", 1767225599.0)]
