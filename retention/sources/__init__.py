"""Readers with declared schemas, and the file sinks of the jobs."""

from retention.sources.tables import (
    CHURN_HISTORY_SCHEMA,
    CHURN_OUTCOMES_SCHEMA,
    NEW_CUSTOMERS_SCHEMA,
    PARAM_GRID_SCHEMA,
    SCORE_LOG_SCHEMA,
    read_table,
    table_path,
)

__all__ = [
    "CHURN_HISTORY_SCHEMA",
    "CHURN_OUTCOMES_SCHEMA",
    "NEW_CUSTOMERS_SCHEMA",
    "PARAM_GRID_SCHEMA",
    "SCORE_LOG_SCHEMA",
    "read_table",
    "table_path",
]
