"""Named jobs: each reads the tables it needs from a folder and returns a DataFrame.

Every job has the signature ``job(spark, folder, **parameters)``; the folder holds one
Parquet table per name (``content.parquet``, ``event_log.parquet`` ...). Where a job's
result can be stated in SQL, the statement lives in ``plans/sql/<job>.sql`` and the tests
compare the two.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str | None:
    """The SQL statement of a job's result over views named after the tables, if it has one."""
    path = os.path.join(SQL_DIR, f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path) as f:
        return f.read()


def available_sql() -> dict:
    return {f[:-4]: reference_sql(f[:-4]) for f in sorted(os.listdir(SQL_DIR)) if f.endswith(".sql")}
