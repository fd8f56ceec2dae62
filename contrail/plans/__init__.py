"""End-to-end jobs.  Each job is ``job(spark, data_dir) -> DataFrame``: it reads
the input tables from ``data_dir``, runs the operators, publishes what the job
publishes into the workspace of that input (see ``contrail.session``) and
returns the result.  Jobs that publish return the published table as read
back, so the returned rows are exactly what a reader of the table gets.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what job ``name`` returns, over views named after the tables."""
    return resources.files("contrail.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files("contrail.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
