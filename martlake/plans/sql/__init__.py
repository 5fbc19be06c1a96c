"""Reference SQL (DuckDB dialect) stating what several reports return.

``conformed_tables.sql`` opens a WITH list that conforms the raw extract
views (registered under their table names); each ``<report>.sql`` either
continues that list or is a plain SELECT over it.  Tests run these
statements in DuckDB over the same files and compare with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

PRELUDE = "conformed_tables"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of reports that have reference SQL."""
    names = [p.name[:-4] for p in resources.files(__package__).iterdir()
             if p.name.endswith(".sql")]
    return sorted(n for n in names if n != PRELUDE)


def conformed_prelude() -> str:
    """The conformed-table CTEs alone; append a SELECT (or more CTEs) to use them."""
    return _read(PRELUDE).rstrip() + "\n"


def reference_sql(name: str) -> str:
    """Complete statement for report ``name``: the conformed-table CTEs
    followed by the report's own SQL."""
    return f"{_read(PRELUDE).rstrip()}\n{_read(name).strip()}\n"
