"""Clean codes that people or systems spell in different ways: ids, state codes, payment methods."""

from __future__ import annotations

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions._cols import ColumnOrName, as_column

# Accented capitals of the Latin blocks and the plain letter of each, by Unicode decomposition.
_PLAIN = {chr(i): unicodedata.normalize("NFD", chr(i))[0] for i in range(0xC0, 0x250) if unicodedata.normalize("NFD", chr(i)) != chr(i)}


def clean_code(text: ColumnOrName) -> Column:
    """``text`` without outer spaces and with a-z as A-Z; NULL when nothing is left."""
    upper = F.translate(F.trim(as_column(text)), string.ascii_lowercase, string.ascii_uppercase)
    return F.when(upper != "", upper)


def method_code(text: ColumnOrName) -> Column:
    """A payment method in capitals, without accents and outer spaces, inner spaces as ``_``."""
    plain = F.translate(F.upper(F.trim(as_column(text))), "".join(_PLAIN), "".join(_PLAIN.values()))
    return F.translate(F.regexp_replace(plain, r"\p{M}", ""), " ", "_")
