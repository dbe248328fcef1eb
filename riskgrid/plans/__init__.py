"""The jobs: one function ``(spark, data_dir) -> DataFrame`` per query.

Some jobs carry reference SQL (``sql/<job>.sql``) that states their result over
the input tables registered as views under their own names; tests run it in
DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Reference SQL of job ``name``."""
    return resources.files("riskgrid.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files("riskgrid.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
