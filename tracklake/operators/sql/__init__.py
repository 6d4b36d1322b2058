"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<name>.sql`` computes the result of the query of that name over the
tables registered as views under their own names. Tests compare the Spark
plans against them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
