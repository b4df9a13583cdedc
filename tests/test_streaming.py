"""Streaming jobs: several micro-batches, stops and restarts give the batch answer.

The landed tables are cut into arrival files (whole deliveries per file, in
arrival order) that appear in two rounds; the job runs once per round from the
same checkpoint, as a job restarted after new files arrived would.
"""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from orderlens import jobs
from orderlens.plans.report import declined_legit_rows
from orderlens.sources import tables
from orderlens.sqlfiles import read_sql
from orderlens.streaming import eventtime, landing, merge, recovery
from orderlens.streaming import report as stream_report
from orderlens.streaming.sources import file_stream
from orderlens.operators.versions import current_orders
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import data_root

PIECES = 8


def _cuts(folder: str, name: str):
    """The table's rows in PIECES arrival-ordered chunks of whole deliveries."""
    t = pq.read_table(os.path.join(folder, f"{name}.parquet"))
    arrivals = sorted(set(t.column("recebido_em").to_pylist()))
    bounds = [arrivals[int(len(arrivals) * i / PIECES)] for i in range(1, PIECES)]
    out, lo = [], None
    for hi in [*bounds, None]:
        mask = None
        if lo is not None:
            mask = pc.greater_equal(t.column("recebido_em"), lo)
        if hi is not None:
            m2 = pc.less(t.column("recebido_em"), hi)
            mask = m2 if mask is None else pc.and_(mask, m2)
        out.append(t.filter(mask))
        lo = hi
    return out


def _drop(chunks, source: str, first: int, last: int) -> None:
    os.makedirs(source, exist_ok=True)
    for i in range(first, last):
        path = os.path.join(source, f"part-{i:03d}.parquet")
        pq.write_table(chunks[i], path)
        os.utime(path, (1_000_000 + i * 10, 1_000_000 + i * 10))


def _two_rounds(spark, folder, name, scratch, run):
    chunks = _cuts(folder, name)
    source = os.path.join(scratch, "fonte")
    schema = tables.load_table(spark, folder, name).schema
    _drop(chunks, source, 0, PIECES // 2)
    run(file_stream(spark, source, schema, files_per_trigger=2))
    _drop(chunks, source, PIECES // 2, PIECES)
    run(file_stream(spark, source, schema, files_per_trigger=2))


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    # "odd" holds repeated rows, repeated keys and NULLs.
    return os.path.join(data_root(), request.param)


def test_recovery_contacts_across_restarts(spark, folder, scratch):
    table, changes, ckpt = (os.path.join(scratch, x) for x in ("contatos", "mudancas", "ckpt"))
    shop = tables.orders(spark, folder)
    _two_rounds(spark, folder, "pagamentos", scratch, lambda s: recovery.keep_contacts(spark, s, shop, table, changes, ckpt))
    expected = duck_rows(folder, read_sql("orderlens.streaming", "stream_recovery_contacts"))
    assert expected
    assert_same_rows(spark_rows(spark.read.parquet(table)), expected, "contacts")


def test_merge_across_restarts(spark, folder, scratch):
    state, ckpt = os.path.join(scratch, "alvo"), os.path.join(scratch, "ckpt")
    _two_rounds(spark, folder, "pedidos", scratch, lambda s: merge.merge_order_files(s, state, ckpt))
    merged = merge.read_merged_orders(spark, state)
    assert_same_rows(spark_rows(merged), spark_rows(current_orders(tables.orders(spark, folder))), "merge")


def test_landing_and_incremental_report_across_restarts(spark, folder, scratch):
    table, ckpt = os.path.join(scratch, "tabela"), os.path.join(scratch, "ckpt")
    _two_rounds(spark, folder, "pedidos", scratch, lambda s: landing.append_deliveries(s, table, ckpt))
    assert_same_rows(spark_rows(spark.read.parquet(table)), spark_rows(tables.orders(spark, folder)), "landing")

    out, ckpt2 = os.path.join(scratch, "relatorio"), os.path.join(scratch, "ckpt2")
    orders = tables.orders(spark, folder)
    run_dir = os.path.join(scratch, "r2")
    _two_rounds(spark, folder, "pagamentos", run_dir, lambda s: stream_report.append_report_rows(s, orders, out, ckpt2))
    expected = declined_legit_rows(orders, tables.payments(spark, folder), 2025)
    assert_same_rows(spark_rows(spark.read.parquet(out)), spark_rows(expected), "report")


def test_state_totals_across_restarts(spark, folder, scratch):
    out, ckpt = os.path.join(scratch, "totais"), os.path.join(scratch, "ckpt")
    orders = tables.orders(spark, folder)
    _two_rounds(spark, folder, "pagamentos", scratch, lambda s: stream_report.state_totals(spark, s, orders, out, ckpt))
    assert_same_rows(spark_rows(spark.read.parquet(out)), spark_rows(jobs.declined_legit_by_state(spark, folder)), "totals")


def test_stream_join_finds_report_rows(spark, folder):
    got = spark_rows(jobs.stream_order_payment_join(spark, folder))
    full = {tuple(r) for r in spark_rows(jobs.declined_legit_report(spark, folder))}
    assert got and all(tuple(r) in full for r in got)


def _counts_and_audit(spark, folder, stream, scratch):
    """Run the window counts and compare them and their audit with the reference SQL."""
    state, audit, ckpt = (os.path.join(scratch, x) for x in ("estado", "atrasados", "ckpt"))
    eventtime.windowed_decline_counts(spark, stream, state, audit, ckpt)
    counts = eventtime.read_window_counts(spark, state)
    assert_same_rows(spark_rows(counts), duck_rows(folder, read_sql("orderlens.streaming", "stream_declined_counts_10min")), "counts")
    late = eventtime.read_late_audit(spark, audit, eventtime.late_audit_schema(tables.payments(spark, folder).schema))
    assert_same_rows(spark_rows(late), duck_rows(folder, read_sql("orderlens.streaming", "stream_late_payments_audit")), "late")


def _kept(spark, folder, stream, scratch):
    """Run the de-duplication and compare it with the reference SQL."""
    sink, state, ckpt = (os.path.join(scratch, x) for x in ("saida", "chaves", "ckpt2"))
    eventtime.dedupe_payment_stream(spark, stream, sink, state, ckpt)
    expected = duck_rows(folder, read_sql("orderlens.streaming", "stream_dedupe_payments"))
    assert_same_rows(spark_rows(spark.read.parquet(sink).drop("lote")), expected, "dedupe")


def test_an_order_file_split_over_batches(spark, scratch):
    # Made-up file with two different rows of order B, one in each batch.
    from tests.fixtures import order, orders

    parts = [[order("A"), order("B")], [order("B", qty=5), order("A")], [order("A", qty=7, rec="2025-06-01 00:00:00")]]
    for i, rows in enumerate(parts):
        orders(spark, rows).coalesce(1).write.parquet(f"{scratch}/in/{i}")
    schema = orders(spark, []).schema
    merge.merge_order_files(file_stream(spark, f"{scratch}/in/*", schema, files_per_trigger=1), f"{scratch}/alvo", f"{scratch}/ckpt")
    assert [(r["ID_PEDIDO"], r["QUANTIDADE"]) for r in merge.read_merged_orders(spark, f"{scratch}/alvo").collect()] == [("A", 2)]
