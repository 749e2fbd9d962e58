"""Reference SQL (DuckDB dialect) stating what a query returns, kept beside the query's code.

Each ``<name>.sql`` file is one SELECT over the job's tables registered as views
under their names. The test suite runs it in DuckDB and compares the result with the
Spark job, row for row, as an independent statement of the same semantics.
"""

from __future__ import annotations

from importlib import resources

_FOLDERS = ("meteoflow.operators", "meteoflow.plans", "meteoflow.streaming")


def reference_sql(name: str) -> str | None:
    """The reference SQL of query `name`, or None when its result is not fixed exactly."""
    for package in _FOLDERS:
        path = resources.files(package) / f"{name}.sql"
        if path.is_file():
            return path.read_text()
    return None


def reference_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    names = []
    for package in _FOLDERS:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                names.append(entry.name[: -len(".sql")])
    return sorted(names)
