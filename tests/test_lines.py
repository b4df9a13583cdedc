"""Parsing and quarantining raw delivered lines, and selecting feed files.

The lines below are made up for the tests, including the deliberately broken ones.
"""

from __future__ import annotations

import datetime as dt

from orderlens.sources.lines import (
    glob_regex,
    parse_order_lines,
    parse_payment_lines,
    quarantine_order_lines,
    quarantine_payment_lines,
    select_feed_files,
)

OF = "entrada/pedidos/pedidos_1.csv.gz"
PF = "entrada/pagamentos/pagamentos_1.json.gz"

ORDER_LINES = [
    (OF, 1, "ID_PEDIDO;PRODUTO;VALOR_UNITARIO;QUANTIDADE;DATA_CRIACAO;UF;ID_CLIENTE"),
    (OF, 2, "A1;Mesa;10.5;2;2025-01-02T03:04:05;SP;7"),
    (OF, 3, "A2;Mesa;1,5;2.0;2025-01-02T03:04:05.123;sp ;x"),
    (OF, 4, 'A3;"Cadeira; azul";3;1;2025-02-30T00:00:00;RJ;8'),
    (OF, 5, "A4;Mesa;3;1;2025-01-02T03:04:05Z"),
    (OF, 6, "A5;Mesa;3;1;2025-01-02 03:04:05;MG;9;extra"),
    (OF, 7, ";Mesa;;;;;"),
    (OF, 8, "A6;  Mesa  ;-2;0;2025-01-02;AC;"),
    ("entrada/pedidos/pedidos_2.csv.gz.tmp", 1, "header"),
    ("entrada/pedidos/pedidos_2.csv.gz.tmp", 2, "Z1;Mesa;1;1;2025-01-02T03:04:05;SP;1"),
    ("entrada/pedidos/LEIAME.txt", 1, "texto"),
    ("entrada/pedidos/sub/pedidos_3.csv.gz", 2, "Z2;Mesa;1;1;2025-01-02T03:04:05;SP;1"),
]

PAYMENT_LINES = [
    (PF, 1, '{"id_pedido": "A1", "forma_pagamento": "PIX", "valor_pagamento": 21, "status": false, '
            '"data_processamento": "2025-01-02T03:05:00", "avaliacao_fraude": {"fraude": false, "score": 0.1}}'),
    (PF, 2, '{"id_pedido": 7, "status": "false", "avaliacao_fraude": {}}'),
    (PF, 3, '[{"id_pedido": "B1", "status": true}, {"id_pedido": "B2", "status": false}]'),
    (PF, 4, '{"id_pedido": "C1", "status": true, "valor_pagamento": "abc"'),
    (PF, 5, '{"Status": true, "id_pedido": "D1"}'),
    (PF, 6, '{"id_pedido": "E1", "status": 0, "avaliacao_fraude": {"fraude": false, "score": "abc"}, "extra": 1}'),
    (PF, 7, '{"id_pedido": "F1", "status": true, "avaliacao_fraude": null, "forma_pagamento": 5}'),
    (PF, 8, '[{"id_pedido": "G1", "status": true}, {"id_pedido": "G2"}]'),
    (PF, 9, '"texto"'),
    ("entrada/pagamentos/manifesto.json", 1, '{"arquivos": 1}'),
    ("entrada/pagamentos/pagamentos_2.json.gz.part", 1, '{"id_pedido": "Z"}'),
]


def _lines(spark, rows):
    return spark.createDataFrame(rows, "arquivo string, linha bigint, texto string")


def test_glob_regex():
    import re

    r = re.compile(glob_regex("entrada/pedidos/*.csv.gz"))
    assert r.match("entrada/pedidos/a.csv.gz")
    assert not r.match("entrada/pedidos/a.csv.gz.tmp")
    assert not r.match("entrada/pedidos/sub/a.csv.gz")
    assert not r.match("entrada/pedidos/a.CSV.GZ")


def test_parse_order_lines(spark):
    rows = {r.linha: r for r in parse_order_lines(_lines(spark, ORDER_LINES)).collect()}
    assert sorted(rows) == [2, 3, 4, 5, 6, 7, 8]
    a1 = rows[2]
    assert (a1.ID_PEDIDO, a1.VALOR_UNITARIO, a1.QUANTIDADE, a1.UF, a1.ID_CLIENTE) == ("A1", 10.5, 2, "SP", 7)
    assert a1.DATA_CRIACAO.astimezone(dt.timezone.utc) == dt.datetime(2025, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)
    a2 = rows[3]
    assert (a2.VALOR_UNITARIO, a2.QUANTIDADE, a2.DATA_CRIACAO, a2.UF, a2.ID_CLIENTE) == (None, None, None, "sp ", None)
    a3 = rows[4]
    assert (a3.PRODUTO, a3.VALOR_UNITARIO, a3.DATA_CRIACAO, a3.UF) == ("Cadeira; azul", 3.0, None, "RJ")
    a4 = rows[5]
    assert (a4.DATA_CRIACAO, a4.UF, a4.ID_CLIENTE) == (None, None, None)
    a5 = rows[6]
    assert (a5.DATA_CRIACAO, a5.UF, a5.ID_CLIENTE) == (None, "MG", 9)
    assert rows[7].ID_PEDIDO is None and rows[7].VALOR_UNITARIO is None
    a6 = rows[8]
    assert (a6.PRODUTO, a6.VALOR_UNITARIO, a6.QUANTIDADE, a6.DATA_CRIACAO, a6.ID_CLIENTE) == ("  Mesa  ", -2.0, 0, None, None)


def test_quarantine_order_lines(spark):
    bad = {r.linha: r.motivo for r in quarantine_order_lines(_lines(spark, ORDER_LINES)).collect()}
    assert sorted(bad) == [3, 4, 5, 6, 7, 8]
    assert bad[5] == bad[6] == "not 7 fields"
    assert bad[7] == "empty order id"
    assert bad[3] == "price is not a number"
    assert "creation time" in bad[4]
    assert "creation time" in bad[8]


def test_parse_payment_lines(spark):
    rows = parse_payment_lines(_lines(spark, PAYMENT_LINES)).collect()
    by_line = {}
    for r in rows:
        by_line.setdefault(r.linha, []).append(r)
    assert sorted(by_line) == [1, 2, 3, 4, 5, 6, 7, 8, 9]
    a = by_line[1][0]
    assert (a.id_pedido, a.valor_pagamento, a.status, a.avaliacao_fraude.fraude) == ("A1", 21.0, False, False)
    b = by_line[2][0]
    assert (b.id_pedido, b.status, tuple(b.avaliacao_fraude)) == ("7", None, (None, None))
    assert [r.id_pedido for r in by_line[3]] == ["B1", "B2"]
    assert [r.status for r in by_line[3]] == [True, False]
    c = by_line[4][0]
    assert c.id_pedido is None and c.status is None
    assert by_line[5][0].status is None and by_line[5][0].id_pedido == "D1"
    e = by_line[6][0]
    assert (e.id_pedido, e.status, e.avaliacao_fraude.fraude, e.avaliacao_fraude.score) == ("E1", None, False, None)
    f = by_line[7][0]
    assert (f.avaliacao_fraude, f.forma_pagamento) == (None, "5")
    assert by_line[9][0].id_pedido is None


def test_quarantine_payment_lines(spark):
    bad = {r.linha: r.motivo for r in quarantine_payment_lines(_lines(spark, PAYMENT_LINES)).collect()}
    assert sorted(bad) == [2, 4, 5, 6, 7, 8, 9]
    assert bad[2] == "status is not a boolean"
    assert bad[4] == "not valid JSON"
    assert bad[5] == "status is missing or null"
    assert bad[6] == "status is not a boolean"
    assert bad[7] == "forma_pagamento is not text"
    assert bad[8] == "status is missing or null"
    assert bad[9] == "not a JSON object"


def test_quotes_in_order_lines(spark):
    texts = ['A1;"TV 32"" LED";1;2;;SP;3', 'A2;TV 32" LED;1;2;;SP;3', 'A3;"back\\";1;2;;SP;3', 'A4;"open;1;2;;SP;3', 'A5;"";1;2;;SP;3', "A6;x;1;2;;SP;3;"]
    table = _lines(spark, [(OF, i + 2, t) for i, t in enumerate(texts)])
    assert [r.PRODUTO for r in sorted(parse_order_lines(table).collect())] == ['TV 32" LED', 'TV 32" LED', "back\\", "open;1;2;;SP;3", None, "x"]
    assert sorted(r.linha for r in quarantine_order_lines(table).collect()) == [5, 7]
    assert sorted(r.linha for r in parse_order_lines(table, good_only=True).collect()) == [2, 3, 4, 6]


def test_values_of_the_wrong_type_and_lines_that_go_on(spark):
    texts = [
        '{"id_pedido": true, "valor_pagamento": "NaN", "forma_pagamento": {"a": 1}, "data_processamento": [1], "status": true}',
        '{"id_pedido": "A", "status": true} lixo',
        "{'id_pedido': 'A', 'status': true}",
        '{"id_pedido": "A", "status": true}, {"id_pedido": "B", "status": true}',
        '{"id_pedido": "A", "status": true}]',
        "",
        '{"id_pedido": "A", "status": true} ',
        '[{"id_pedido": "A", "status": true}, 5]',
        '{"id_pedido": "A", "status": true, "avaliacao_fraude": [], "valor_pagamento": 1e2}',
    ]
    table = _lines(spark, [(PF, i, t) for i, t in enumerate(texts)])
    rows = [tuple(r)[2:] for r in sorted(parse_payment_lines(table).collect(), key=lambda r: r.linha)]
    none, a = (None,) * 6, ("A", None, None, True, None, None)
    assert rows == [(None, None, None, True, None, None), none, none, none, none, none, a, none, ("A", None, 100.0, True, None, None)]
    assert sorted(r.linha for r in quarantine_payment_lines(table).collect()) == [0, 1, 2, 3, 4, 5, 7, 8]


def test_select_feed_files(spark):
    got = {(r.arquivo, r.feed, r.linhas) for r in select_feed_files(_lines(spark, ORDER_LINES), _lines(spark, PAYMENT_LINES)).collect()}
    assert got == {(OF, "pedidos", 8), (PF, "pagamentos", 9)}


def test_each_line_is_parsed_once(spark):
    # A filter on the result would be pushed down, with the parser in it many times.
    lines = spark.range(3).selectExpr("cast(id AS string) arquivo", "id linha", "cast(id AS string) texto")
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    assert plan(quarantine_payment_lines(lines)).count("parseJson") == 1
    assert plan(quarantine_order_lines(lines)).count("from_csv") == 1
    assert plan(parse_order_lines(lines, good_only=True)).count("from_csv") == 1
