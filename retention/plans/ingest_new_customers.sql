-- ingest_new_customers: the expected result stated in DuckDB SQL over the retention tables.
WITH arrivals AS (
  SELECT customer_id, name, age, total_purchase, account_manager, years, num_sites,
         location, company, arrived_at, ingested_at AS first_ingested_at, deliveries,
         COALESCE(age IS NOT NULL
    AND total_purchase IS NOT NULL AND NOT isnan(total_purchase)
    AND account_manager IS NOT NULL
    AND years IS NOT NULL AND NOT isnan(years)
    AND num_sites IS NOT NULL, FALSE) AS valid
  FROM (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS deliveries,
           row_number() OVER (PARTITION BY customer_id ORDER BY ingested_at) AS rn
    FROM new_customers
  ) WHERE rn = 1
)
SELECT * FROM arrivals
