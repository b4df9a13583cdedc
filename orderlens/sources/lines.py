"""Parse raw delivered lines with Spark, line by line, against the declared feeds.

Delivered files are often landed first as raw lines -- a table of ``arquivo``
(file path), ``linha`` (1-based line number) and ``texto`` (the line).  The
functions here turn such a table into typed feed rows with the same rules the
file readers in :mod:`orderlens.sources.files` apply, and set aside the lines
that break the feed contract so they can be inspected and redelivered.

All parsing is done by Spark's CSV parser (``from_csv``) and variant functions;
no line passes through Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.timeutil import parse_feed_time
from orderlens.sources.schemas import (
    ORDER_COLUMNS,
    ORDER_FEED_GLOB,
    PAYMENT_FEED_GLOB,
    PAYMENT_SCHEMA,
    nullable,
)

# Order fields read as text first; typing happens in typed_order_fields.
ORDER_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in ORDER_COLUMNS])
# A quote inside a quoted field is doubled; a backslash is an ordinary character.
CSV_OPTIONS = {"sep": ";", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
# Spark puts a line here when it does not have as many fields as the schema.
_MISFIT = "_misfit"

# What counts as a plain number in a CSV field: optional sign, digits with an
# optional fraction (dot only) and exponent for doubles; digits for integers.
PLAIN_DOUBLE = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
PLAIN_INTEGER = r"^[+-]?[0-9]+$"

ORDER_FIELD_COUNT = len(ORDER_COLUMNS)
_LINE_SCHEMA = ", ".join(f"{c} string" for c in [*ORDER_COLUMNS, _MISFIT])


def glob_regex(glob: str) -> str:
    """Anchored regex for a path glob: ``*`` and ``?`` never cross ``/``."""
    out = []
    for ch in glob:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def in_glob(path: Column, glob: str) -> Column:
    """True when ``path`` matches ``glob`` (case-sensitive)."""
    return path.rlike(glob_regex(glob))


def _blank_to_null(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def _typed_fields(text: Column) -> tuple[dict[str, Column], dict[str, Column]]:
    """(raw text, typed value) per order column, from a struct of text fields."""
    raw = {c: _blank_to_null(text.getField(c)) for c in ORDER_COLUMNS}
    typed = dict(raw)
    typed["VALOR_UNITARIO"] = F.when(raw["VALOR_UNITARIO"].rlike(PLAIN_DOUBLE), raw["VALOR_UNITARIO"].try_cast("double"))
    typed["QUANTIDADE"] = F.when(raw["QUANTIDADE"].rlike(PLAIN_INTEGER), raw["QUANTIDADE"].try_cast("bigint"))
    typed["DATA_CRIACAO"] = parse_feed_time(raw["DATA_CRIACAO"])
    typed["ID_CLIENTE"] = F.when(raw["ID_CLIENTE"].rlike(PLAIN_INTEGER), raw["ID_CLIENTE"].try_cast("bigint"))
    return raw, typed


def typed_order_fields(text: Column) -> list[Column]:
    """Declared order columns from a struct of text fields (``ORDER_TEXT_SCHEMA``).

    Empty fields are NULL.  Price and quantities must be plain numbers of their
    type ("1,5" or "2.0" as a quantity give NULL); the creation time must be
    exactly ``yyyy-MM-ddTHH:mm:ss`` with a real date, read as UTC.  Text
    fields keep spaces and case as delivered.
    """
    _, typed = _typed_fields(text)
    return [typed[c].alias(c) for c in ORDER_COLUMNS]


def _order_text(lines: DataFrame, glob: str) -> DataFrame:
    """Data lines of order files matching ``glob``, with their text fields."""
    return lines.where(in_glob(F.col("arquivo"), glob) & (F.col("linha") > 1)).select(
        "arquivo",
        "linha",
        "texto",
        F.from_csv(F.col("texto"), _LINE_SCHEMA, {**CSV_OPTIONS, "columnNameOfCorruptRecord": _MISFIT}).alias("_f"),
    )


def parse_order_lines(lines: DataFrame, glob: str = ORDER_FEED_GLOB, good_only: bool = False) -> DataFrame:
    """Typed order rows from raw lines of order CSV files.

    Only files matching ``glob`` count and line 1 of each file is its header,
    skipped whatever it says.  Fields split on ``;`` (a double-quoted field may
    hold ``;``) and bind by position; missing fields are NULL and extra fields
    are dropped.  Output: ``arquivo``, ``linha`` and the declared order columns.
    With ``good_only`` the lines that :func:`quarantine_order_lines` sets aside are left out.
    """
    t = _order_text(lines, glob)
    if good_only:
        # Not a filter, for the reason that _with_problem gives.
        t = t.select("arquivo", "linha", F.explode(F.when(order_line_problem(F.col("_f")).isNull(), F.array("_f"))).alias("_f"))
    return t.select("arquivo", "linha", *typed_order_fields(F.col("_f")))


def order_line_problem(fields: Column) -> Column:
    """Short reason a data line breaks the order layout, or NULL when it fits."""
    raw, typed = _typed_fields(fields)

    def unparsed(c: str) -> Column:
        return raw[c].isNotNull() & typed[c].isNull()

    return (
        F.when(fields.getField(_MISFIT).isNotNull(), F.lit(f"not {ORDER_FIELD_COUNT} fields"))
        .when(raw["ID_PEDIDO"].isNull(), F.lit("empty order id"))
        .when(unparsed("VALOR_UNITARIO"), F.lit("price is not a number"))
        .when(unparsed("QUANTIDADE"), F.lit("quantity is not an integer"))
        .when(unparsed("DATA_CRIACAO"), F.lit("creation time is not yyyy-MM-ddTHH:mm:ss"))
        .when(unparsed("ID_CLIENTE"), F.lit("customer id is not an integer"))
    )


def _with_problem(lines: DataFrame, problem: Column) -> DataFrame:
    """The lines that have a ``problem``, with it as ``motivo``.

    A filter on the reason would be pushed below the parsed value, and Spark would then parse each line again
    wherever the reason looks at it.  Exploding an array of the reasons found keeps the parsing to once a line.
    """
    found = F.filter(F.array(problem), lambda p: p.isNotNull())
    return lines.select("arquivo", "linha", "texto", F.explode(found).alias("motivo"))


def quarantine_order_lines(lines: DataFrame, glob: str = ORDER_FEED_GLOB) -> DataFrame:
    """Data lines of order files that break the order layout, with a reason.

    A line is bad when it does not have exactly seven fields, its id is empty,
    or a non-empty price, quantity, time or customer field does not parse.
    Output: ``arquivo``, ``linha``, ``texto`` as delivered and ``motivo``.
    """
    return _with_problem(_order_text(lines, glob), order_line_problem(F.col("_f")))


# -- payments -----------------------------------------------------------------

PAYMENT_READ_SCHEMA = nullable(PAYMENT_SCHEMA)

# JSON value kinds accepted per known payment key (variant type names).
_NUMBER = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
_STRING = "^STRING$"
_TEXT = "^(STRING|TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
_BOOLEAN = "^BOOLEAN$"
_OBJECT = "^OBJECT.*$"
# Ends the array that a line is put in; see with_line_value.
_END = "end of the line"


def with_line_value(lines: DataFrame, texto: str) -> DataFrame:
    """``lines`` with ``_v``: the one JSON value that a line consists of, as a variant; NULL when it is anything else.

    Spark's parser stops after the first value and ignores what follows.  So the line is put in an
    array before a mark, which is the second element only if nothing else follows the value.  The
    array has a column of its own, so that each line is parsed once.
    """
    both = F.try_parse_json(F.concat(F.lit("["), F.col(texto), F.lit(f',"{_END}"]')))
    alone = F.try_variant_get("_both", "$[1]", "string") == _END
    return lines.withColumn("_both", both).withColumn("_v", F.when(alone, F.variant_get("_both", "$[0]", "variant"))).drop("_both")


def _kind(value: Column) -> Column:
    return F.schema_of_variant(value)


def _payment_fields(o: Column) -> list[Column]:
    """The declared payment columns from one JSON object; a value of the wrong type is NULL."""

    def take(path: str, kinds: str, dtype: str) -> Column:
        return F.when(_kind(F.variant_get(o, path, "variant")).rlike(kinds), F.try_variant_get(o, path, dtype))

    review = F.struct(
        take("$.avaliacao_fraude.fraude", _BOOLEAN, "boolean").alias("fraude"), take("$.avaliacao_fraude.score", _NUMBER, "double").alias("score")
    )
    return [
        take("$.id_pedido", _TEXT, "string").alias("id_pedido"),
        take("$.forma_pagamento", _TEXT, "string").alias("forma_pagamento"),
        take("$.valor_pagamento", _NUMBER, "double").alias("valor_pagamento"),
        take("$.status", _BOOLEAN, "boolean").alias("status"),
        take("$.data_processamento", _TEXT, "string").alias("data_processamento"),
        F.when(_kind(F.variant_get(o, "$.avaliacao_fraude", "variant")).rlike(_OBJECT), review).alias("avaliacao_fraude"),
    ]


def payment_rows(lines: DataFrame, texto: str = "texto") -> DataFrame:
    """Typed payments from the JSON text in column ``texto``, which they replace; see :func:`parse_payment_lines`."""
    kept = [c for c in lines.columns if c != texto]
    elements = F.try_variant_get("_v", "$", "array<variant>")
    objects = F.forall(elements, lambda o: _kind(o).rlike(_OBJECT))
    return (
        with_line_value(lines, texto)
        .select(*kept, F.explode(F.when(_kind(F.col("_v")).startswith("ARRAY") & objects, elements).otherwise(F.array("_v"))).alias("_o"))
        .select(*kept, *_payment_fields(F.col("_o")))
    )


def parse_payment_lines(lines: DataFrame, glob: str = PAYMENT_FEED_GLOB) -> DataFrame:
    """Typed payment rows from raw lines of payment JSON Lines files.

    Each line gives one row; a line holding an array of objects gives one row
    per element; a line that is not valid JSON gives one row with every feed
    field NULL.  Fields bind by exact key; a value of the wrong JSON type nulls
    that field only; a JSON number in a text field becomes its text.
    """
    return payment_rows(lines.where(in_glob(F.col("arquivo"), glob)).select("arquivo", "linha", "texto"))


def payment_line_problem(parsed: Column) -> Column:
    """Short reason a payment line breaks the payment schema, or NULL when it fits, from its JSON value."""
    kind = _kind(parsed)
    elements = F.try_variant_get(parsed, "$", "array<variant>")
    first_bad = F.try_element_at(
        F.filter(F.transform(elements, _object_problem), lambda r: r.isNotNull()),
        F.lit(1),
    )
    return (
        F.when(parsed.isNull(), F.lit("not valid JSON"))
        .when(kind.startswith("ARRAY"), first_bad)
        .otherwise(_object_problem(parsed))
    )


def _object_problem(o: Column) -> Column:
    """Column version of the per-object payment checks."""

    def at(path: str) -> Column:
        return F.variant_get(o, path, "variant")

    def kind(path: str) -> Column:
        return _kind(at(path))

    def present(path: str) -> Column:
        return at(path).isNotNull() & (kind(path) != F.lit("VOID"))

    def wrong(path: str, allowed: str) -> Column:
        return present(path) & ~kind(path).rlike(allowed)

    return (
        F.when(~_kind(o).rlike(_OBJECT), F.lit("not a JSON object"))
        .when(wrong("$.id_pedido", _TEXT), F.lit("id_pedido has a wrong type"))
        .when(wrong("$.forma_pagamento", _STRING), F.lit("forma_pagamento is not text"))
        .when(wrong("$.valor_pagamento", _NUMBER), F.lit("valor_pagamento is not a number"))
        .when(wrong("$.status", _BOOLEAN), F.lit("status is not a boolean"))
        .when(wrong("$.data_processamento", _STRING), F.lit("data_processamento is not text"))
        .when(wrong("$.avaliacao_fraude", _OBJECT), F.lit("avaliacao_fraude is not an object"))
        .when(wrong("$.avaliacao_fraude.fraude", _BOOLEAN), F.lit("avaliacao_fraude.fraude is not a boolean"))
        .when(wrong("$.avaliacao_fraude.score", _NUMBER), F.lit("avaliacao_fraude.score is not a number"))
        .when(~present("$.id_pedido"), F.lit("id_pedido is missing or null"))
        .when(~present("$.status"), F.lit("status is missing or null"))
    )


def quarantine_payment_lines(lines: DataFrame, glob: str = PAYMENT_FEED_GLOB) -> DataFrame:
    """Lines of payment files that break the payment schema, with a reason.

    Bad: not valid JSON; neither an object nor an array of objects; a known key
    (exact case, also inside ``avaliacao_fraude``) holding a value of the wrong
    JSON type (a number is fine for ``id_pedido``); ``id_pedido`` or ``status``
    missing or null.  An array is bad when any element is bad.
    """
    return _with_problem(with_line_value(lines.where(in_glob(F.col("arquivo"), glob)), "texto"), payment_line_problem(F.col("_v")))


# -- delivered files ----------------------------------------------------------


def select_feed_files(
    order_lines: DataFrame,
    payment_lines: DataFrame,
    order_glob: str = ORDER_FEED_GLOB,
    payment_glob: str = PAYMENT_FEED_GLOB,
) -> DataFrame:
    """The delivered files each feed glob takes, with their line counts.

    Partial uploads (``.tmp``, ``.part``), manifests and notes do not match the
    globs and are skipped.  Output: ``arquivo``, ``feed``, ``linhas``.
    """

    def files(lines: DataFrame, glob: str, feed: str) -> DataFrame:
        return (
            lines.where(in_glob(F.col("arquivo"), glob))
            .groupBy("arquivo")
            .agg(F.count(F.lit(1)).alias("linhas"))
            .select("arquivo", F.lit(feed).alias("feed"), "linhas")
        )

    return files(order_lines, order_glob, "pedidos").unionByName(files(payment_lines, payment_glob, "pagamentos"))
