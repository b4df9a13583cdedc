"""Current order versions, payment copies and correction history on made-up rows."""

from __future__ import annotations

from orderlens.operators.versions import current_orders, dedupe_payments, order_correction_history
from tests import fixtures as fx


def test_current_orders_rules(spark):
    rows = [
        fx.order("A", price=1.0, arquivo="f1", rec="2025-01-01 00:00:00"),
        fx.order("A", price=2.0, arquivo="f2", rec="2025-01-02 00:00:00"),
        fx.order("B", price=1.0, arquivo="f1", rec="2025-01-01 00:00:00"),
        fx.order("B", price=1.0, arquivo="f1", rec="2025-01-01 00:00:00"),
        fx.order("C", price=1.0, arquivo="f3", rec="2025-01-03 00:00:00"),
        fx.order("C", price=2.0, arquivo="f3", rec="2025-01-03 00:00:00"),
        fx.order("D", price=1.0, arquivo="f1", rec="2025-01-05 00:00:00"),
        fx.order("D", price=2.0, arquivo="f9", rec="2025-01-05 00:00:00"),
        fx.order("E", price=None, uf=None, arquivo="f1", rec="2025-01-01 00:00:00"),
        fx.order("E", price=None, uf=None, arquivo="f1", rec="2025-01-01 00:00:00"),
        fx.order("e", price=3.0, arquivo="f1", rec="2025-01-01 00:00:00"),
        fx.order(None, arquivo="f1"),
    ]
    got = {r.ID_PEDIDO: r for r in current_orders(fx.orders(spark, rows)).collect()}
    assert set(got) == {"A", "B", "D", "E", "e"}
    assert got["A"].VALOR_UNITARIO == 2.0
    assert got["D"].arquivo == "f9"
    assert got["E"].VALOR_UNITARIO is None and got["E"].UF is None


def test_dedupe_payment_copies(spark):
    rows = [
        fx.payment("A", arquivo="p2", rec="2025-01-02 00:00:00"),
        fx.payment("A", arquivo="p1", rec="2025-01-02 00:00:00"),
        fx.payment("A", arquivo="p0", rec="2025-01-03 00:00:00"),
        fx.payment("A", score=None, arquivo="p5", rec="2025-01-05 00:00:00"),
        fx.payment("A", score=None, arquivo="p4", rec="2025-01-06 00:00:00"),
        fx.payment(None, assessment=False, arquivo="p1"),
        fx.payment(None, assessment=False, arquivo="p1"),
    ]
    got = sorted(
        ((r.id_pedido, r.avaliacao_fraude.score if r.avaliacao_fraude else "none", r.arquivo, r.copias) for r in dedupe_payments(fx.payments(spark, rows)).collect()),
        key=str,
    )
    assert got == sorted([("A", 0.1, "p1", 3), ("A", None, "p5", 2), (None, "none", "p1", 2)], key=str)


def test_correction_history_text(spark):
    rows = [
        fx.order("A", price=10.0, qty=1, uf="SP", time="2025-01-01 10:00:00", arquivo="f1", rec="2025-01-01 11:00:00"),
        fx.order("A", price=10.5, qty=1, uf=None, time="2025-01-01 10:00:00", arquivo="f2", rec="2025-01-02 11:00:00"),
        fx.order("A", price=10.5, qty=1, uf=None, time="2025-01-01 10:00:00", arquivo="f2", rec="2025-01-02 11:00:00"),
        fx.order("A", price=10.5, qty=3, uf=None, time="2025-01-02 09:08:07", arquivo="f3", rec="2025-01-03 11:00:00"),
        fx.order("T", price=1.0, arquivo="f1", rec="2025-01-01 11:00:00"),
        fx.order("T", price=2.0, arquivo="f1", rec="2025-01-01 11:00:00"),
        fx.order("T", price=3.0, arquivo="f2", rec="2025-01-02 11:00:00"),
    ]
    got = sorted((r.ID_PEDIDO, r.versao, r.coluna, r.antes, r.depois, r.arquivo) for r in order_correction_history(fx.orders(spark, rows)).collect())
    assert got == [
        ("A", 2, "UF", "SP", None, "f2"),
        ("A", 2, "VALOR_UNITARIO", "10.0", "10.5", "f2"),
        ("A", 3, "DATA_CRIACAO", "2025-01-01 10:00:00", "2025-01-02 09:08:07", "f3"),
        ("A", 3, "QUANTIDADE", "1", "3", "f3"),
    ]
