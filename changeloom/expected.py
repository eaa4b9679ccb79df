"""Load the DuckDB reference SQL that independently defines each query's expected result.

Each query's SQL is stored as `sql/<query name>.sql` next to its module. It reads the feeds as
views and may use the CTEs in this package's `sql/shared.sql`.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

SHARED_SQL_PATH = Path(__file__).parent / "sql" / "shared.sql"


def load_expected_sql(query: Callable[..., object]) -> str | None:
    """Return a query's runnable reference SQL, or None if the query has no SQL equivalent."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not sql_path.exists():
        return None
    shared_sql, query_sql = (
        path.read_text(encoding="utf-8") for path in (SHARED_SQL_PATH, sql_path)
    )
    return f"{shared_sql}SELECT * FROM (\n{query_sql})"
