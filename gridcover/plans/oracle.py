"""Reference SQL of the reports, for DuckDB over the tables registered as views by name.

Each ``sql/<report>.sql`` states in plain SQL what the report of that name returns, written
independently of the Spark plans (for instance completeness from per-channel rows rather than
widened columns), so comparing the two checks one against the other.
"""

from __future__ import annotations

from importlib import resources


def _load() -> dict[str, str]:
    folder = resources.files(__package__).joinpath("sql")
    return {entry.name[:-4]: entry.read_text(encoding="utf-8")
            for entry in folder.iterdir() if entry.name.endswith(".sql")}


ORACLE_SQL: dict[str, str] = _load()
