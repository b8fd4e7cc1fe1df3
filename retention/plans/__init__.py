"""Named queries over a folder of retention tables.

Each function takes a session and the folder holding the Parquet tables
(churn_history, new_customers, churn_outcomes, score_log, param_grid) and
returns a DataFrame.  Where a query's result can be stated in SQL, a file
``<query>.sql`` beside this package states it for DuckDB over the same
tables; the test suite compares the two.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """The SQL statement of query ``name`` (DuckDB dialect)."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def expected_sql_names() -> list[str]:
    """Queries that come with a SQL statement of their result."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
