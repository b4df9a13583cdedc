"""Reference SQL shipped beside the query code.

Some queries come with a ``<query>.sql`` file next to their module: the same
question written as one DuckDB SQL statement over the tables ``pedidos``,
``pagamentos``, ``pedidos_texto`` and ``pagamentos_texto``.  Tests run it next
to the Spark job on small tables and compare the answers.
"""

from __future__ import annotations

from importlib import resources


def read_sql(package: str, name: str) -> str:
    """The text of ``<name>.sql`` in ``package`` (e.g. ``orderlens.plans``)."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
