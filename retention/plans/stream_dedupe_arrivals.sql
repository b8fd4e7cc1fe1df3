-- stream_dedupe_arrivals: the expected result stated in DuckDB SQL over the retention tables.
SELECT customer_id, arrived_at, ingested_at AS first_ingested_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ingested_at) AS rn FROM new_customers
) WHERE rn = 1
