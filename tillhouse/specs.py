"""Reference DuckDB SQL that specifies each job's output, for documentation and tests.

A job's statement is ``sql/<function name>.sql`` in the job's package. It runs on the tables of a
dataset folder and may use the CTEs in ``sources/sql/derived_tables.sql``. The statements are
written for clarity, not for scale.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_DERIVED_TABLES = Path(__file__).parent / "sources" / "sql" / "derived_tables.sql"


def with_derived_tables(statement: str) -> str:
    """Prepend the shared CTEs to ``statement`` to make it self-contained."""
    return (
        f"{_DERIVED_TABLES.read_text(encoding='utf-8')}SELECT * FROM (\n{statement}\n)"
    )


def get_job_statement(job: Callable) -> str | None:
    """Return the SQL for a job's entry point, or None if its output is not specified exactly."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None


def spec_sql(job: Callable) -> str | None:
    """Return the job's SQL, with the shared CTEs prepended if it references any of them."""
    statement = get_job_statement(job)
    cte_names = re.findall(
        r"(\w+) AS \($", _DERIVED_TABLES.read_text(encoding="utf-8"), re.MULTILINE
    )
    if statement and not set(cte_names).isdisjoint(re.findall(r"\w+", statement)):
        return with_derived_tables(statement)
    return statement
