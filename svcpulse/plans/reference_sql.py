"""DuckDB SQL stating what some jobs return, kept beside the jobs as ``sql/<job>.sql``.

The statements read the tables as views named after them. Tests run them over the same
Parquet files and compare with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    folder = resources.files("svcpulse.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files("svcpulse.plans").joinpath("sql", f"{name}.sql").read_text()
