"""Plain-SQL statements of what the jobs compute, where SQL can state it.

Each ``<query>.sql`` file computes over views named like the tables
(``condominios``, ``imoveis``, ``moradores``, ``transacoes``, ``arquivos_csv``)
what the DataFrame job of the same name returns.  The tests run them on DuckDB
and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
