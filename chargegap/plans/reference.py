"""Reference SQL (DuckDB dialect) stating what a job returns, for tests.

Each ``sql/<job>.sql`` file is a query over the raw tables registered as views
under their table names (station_loaded, registration_loaded, ...).  The tests
run it next to the Spark job of the same name and compare the results."""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files(__package__).joinpath("sql")
    return {p.name[:-4]: p.read_text(encoding="utf-8")
            for p in sorted(folder.iterdir(), key=lambda p: p.name) if p.name.endswith(".sql")}
