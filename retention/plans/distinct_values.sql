-- distinct_values: the expected result stated in DuckDB SQL over the retention tables.
SELECT DISTINCT company FROM churn_history
