-- retention_curve: the expected result stated in DuckDB SQL over the retention tables.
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
), known AS (
  SELECT customer_id, churned, observed_at,
         max(observed_at) OVER (PARTITION BY customer_id) AS last_at
  FROM churn_outcomes WHERE churned IS NOT NULL
), outcomes AS (
  SELECT customer_id, min(churned) AS label, max(observed_at) AS observed_at
  FROM known WHERE observed_at = last_at
  GROUP BY customer_id HAVING min(churned) = max(churned)
), followed AS (
  SELECT a.account_manager, o.label,
         CAST(greatest(floor((epoch_us(o.observed_at) - epoch_us(a.arrived_at)) / 86400000000.0), 0) AS INTEGER) AS day
  FROM arrivals a JOIN outcomes o USING (customer_id)
), days AS (
  SELECT account_manager, day, count(*) FILTER (label = 1) AS churners FROM followed GROUP BY ALL
), risks AS (
  SELECT d.account_manager, d.day, d.churners,
         (SELECT count(*) FROM followed f
          WHERE f.account_manager IS NOT DISTINCT FROM d.account_manager AND f.day >= d.day) AS at_risk
  FROM days d WHERE d.churners > 0
)
SELECT account_manager, day, at_risk, churners,
       product(1 - churners / at_risk) OVER (PARTITION BY account_manager ORDER BY day) AS retained
FROM risks
