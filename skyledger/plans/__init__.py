"""Named jobs and reports; each entry point takes (spark, data folder).

``sql/`` holds, for many jobs, a DuckDB statement over the same input tables
that states what the job returns; tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The DuckDB statement stating what job ``name`` returns, if there is one."""
    path = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return path.read_text() if path.is_file() else None


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
