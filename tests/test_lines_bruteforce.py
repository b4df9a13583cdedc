"""Raw-line parsing and quarantine checked against plain-Python readings of the same lines."""

from __future__ import annotations

import csv
import datetime as dt
import json
import os
import re

import pytest

from orderlens.sources import lines as L
from orderlens.sources import tables
from tests.conftest import data_root

TIME = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$")
DOUBLE = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")
INTEGER = re.compile(r"^[+-]?\d+$")


def py_time(s):
    if s is None or not TIME.match(s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%dT%H:%M:%S").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None


def py_double(s):
    return float(s) if s is not None and DOUBLE.match(s) else None


def py_int(s):
    if s is None or not INTEGER.match(s):
        return None
    v = int(s)
    return v if -(2**63) <= v < 2**63 else None


def split_fields(text):
    return next(csv.reader([text], delimiter=";", quotechar='"'))


def py_order(text):
    f = [x if x != "" else None for x in split_fields(text)]
    f = (f + [None] * 7)[:7]
    return (f[0], f[1], py_double(f[2]), py_int(f[3]), py_time(f[4]), f[5], py_int(f[6]))


def py_order_bad(text):
    raw = split_fields(text)
    if len(raw) != 7:
        return True
    f = [x if x != "" else None for x in raw]
    if f[0] is None:
        return True
    return any(
        f[i] is not None and conv(f[i]) is None for i, conv in ((2, py_double), (3, py_int), (4, py_time), (6, py_int))
    )


def _number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def py_object_bad(o):
    if not isinstance(o, dict):
        return True
    kinds = {
        "id_pedido": lambda v: isinstance(v, str) or _number(v),
        "forma_pagamento": lambda v: isinstance(v, str),
        "valor_pagamento": _number,
        "status": lambda v: isinstance(v, bool),
        "data_processamento": lambda v: isinstance(v, str),
        "avaliacao_fraude": lambda v: isinstance(v, dict),
    }
    for k, ok in kinds.items():
        if k in o and o[k] is not None and not ok(o[k]):
            return True
    review = o.get("avaliacao_fraude")
    if isinstance(review, dict):
        if review.get("fraude") is not None and not isinstance(review["fraude"], bool):
            return True
        if review.get("score") is not None and not _number(review["score"]):
            return True
    return o.get("id_pedido") is None or o.get("status") is None


def py_payment_bad(text):
    try:
        v = json.loads(text)
    except ValueError:
        return True
    if isinstance(v, list):
        return any(py_object_bad(o) for o in v)
    return py_object_bad(v)


FOLDERS = ["sf0.01", "odd"]


def _raw(spark, folder, name, glob):
    rows = tables.load_table(spark, folder, name).collect()
    rx = re.compile(L.glob_regex(glob))
    return [r for r in rows if rx.match(r.arquivo)]


@pytest.mark.parametrize("data", FOLDERS)
def test_order_lines_against_python(spark, data):
    folder = os.path.join(data_root(), data)
    raw = [r for r in _raw(spark, folder, "pedidos_texto", "entrada/pedidos/*.csv.gz") if r.linha > 1]
    parsed = {(r.arquivo, r.linha): r for r in L.parse_order_lines(tables.order_lines(spark, folder)).collect()}
    assert len(parsed) == len(raw)
    for r in raw:
        got = parsed[(r.arquivo, r.linha)]
        want = py_order(r.texto)
        ts = got.DATA_CRIACAO.astimezone(dt.timezone.utc) if got.DATA_CRIACAO else None
        assert (got.ID_PEDIDO, got.PRODUTO, got.VALOR_UNITARIO, got.QUANTIDADE, ts, got.UF, got.ID_CLIENTE) == want, r.texto
    bad = {(r.arquivo, r.linha) for r in L.quarantine_order_lines(tables.order_lines(spark, folder)).collect()}
    assert bad == {(r.arquivo, r.linha) for r in raw if py_order_bad(r.texto)}


@pytest.mark.parametrize("data", FOLDERS)
def test_payment_quarantine_against_python(spark, data):
    folder = os.path.join(data_root(), data)
    raw = _raw(spark, folder, "pagamentos_texto", "entrada/pagamentos/*.json.gz")
    bad = {(r.arquivo, r.linha) for r in L.quarantine_payment_lines(tables.payment_lines(spark, folder)).collect()}
    assert bad == {(r.arquivo, r.linha) for r in raw if py_payment_bad(r.texto)}


@pytest.mark.parametrize("data", FOLDERS)
def test_payment_lines_row_counts_against_python(spark, data):
    folder = os.path.join(data_root(), data)
    raw = _raw(spark, folder, "pagamentos_texto", "entrada/pagamentos/*.json.gz")
    expected = 0
    for r in raw:
        try:
            v = json.loads(r.texto)
        except ValueError:
            expected += 1
            continue
        expected += len(v) if isinstance(v, list) else 1
    assert L.parse_payment_lines(tables.payment_lines(spark, folder)).count() == expected
