"""Reference DuckDB queries for each job's expected output, over the tables in a data directory.

The queries are not designed to scale and share no code with the jobs, so tests can compare the two
implementations. Jobs that open workbook files, approximate results or train models have no query.
"""

from __future__ import annotations

from importlib import resources

# CTEs available to every query. Each may reference the ones listed before it.
_SHARED_CTES = (
    "printed_cells",
    "main_cells",
    "sheet_ends",
    "usable_sections",
    "wanted_sheets",
    "job_sections",
    "section_cells",
    "workbook_arrivals",
    "attempts",
)


def build_query(job: str) -> str:
    """Build a self-contained query that returns the expected rows for ``job``."""
    ctes = ",\n".join(
        f"{name} AS (\n{_read('shared', name + '.sql')})" for name in _SHARED_CTES
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{_read(job + '.sql')})"


def _read(*path: str) -> str:
    return resources.files(__name__).joinpath(*path).read_text(encoding="utf-8")
