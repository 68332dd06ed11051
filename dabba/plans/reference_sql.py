"""Reference SQL for exact reports.

A ``<report>.sql`` file in this package states, in DuckDB's dialect over
views named after the tables, what the report of the same name returns.
The tests run both and compare.  Integers come out as BIGINT and decimals
as DOUBLE so the two engines' results compare directly.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The reference SQL for report ``name``, or None if it has none."""
    f = resources.files(__package__).joinpath(f"{name}.sql")
    return f.read_text() if f.is_file() else None


def reference_sql_by_name() -> dict[str, str]:
    out = {}
    for f in resources.files(__package__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[: -len(".sql")]] = f.read_text()
    return dict(sorted(out.items()))
