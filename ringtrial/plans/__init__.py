"""End-to-end queries over a folder of tables, and the SQL that states them.

``statement_sql(name)`` returns an independent statement of a query in plain
SQL over views named after the tables; the test suite runs it on DuckDB and
compares the answers.
"""

from __future__ import annotations

from importlib import resources


def statement_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def statement_names() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
