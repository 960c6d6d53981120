"""Plain-SQL statements of what some jobs return, used to test the jobs.

Each ``sql/<name>.sql`` file states one job's result in DuckDB SQL over the
raw input tables, registered as views under their table names.  Shared
definitions (typed complaints, the lookups, the reports the views build on)
live in ``sql/common.sql`` as named common table expressions and are put in
front of each statement.
"""

from __future__ import annotations

import functools
from importlib import resources

_PACKAGE = "complaintlens.plans.sql"


@functools.cache
def _text(name: str) -> str | None:
    try:
        return resources.files(_PACKAGE).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    except FileNotFoundError:
        return None


def result_sql(name: str) -> str | None:
    """The full statement for job ``name``, or None when plain SQL cannot state it."""
    body = _text(name)
    if body is None:
        return None
    return with_common(body)


def with_common(body: str) -> str:
    """``body`` (more named expressions and a SELECT, or a SELECT) after the shared ones."""
    common = _text("common").strip().rstrip(",")
    body = body.strip()
    joiner = "\n" if body.upper().startswith("SELECT") else ",\n"
    return f"WITH {common}{joiner}{body}"
