"""Hand-written SQL that states what each KPI job returns.

The ``sql/`` folder beside this module holds one DuckDB-dialect query per job,
named after the job, over views named like the input tables. They are
written from the KPI definitions, not generated from the catalog, so the
tests that run both sides check the catalog against an independent text.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    folder = resources.files("playerlens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    path = resources.files("playerlens.plans").joinpath("sql", f"{name}.sql")
    if not path.is_file():
        raise KeyError(f"no reference SQL for {name!r}")
    return path.read_text()
