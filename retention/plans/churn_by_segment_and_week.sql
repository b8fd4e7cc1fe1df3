-- churn_by_segment_and_week: the expected result stated in DuckDB SQL over the retention tables.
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
), k AS (
  SELECT customer_id, churned, observed_at FROM churn_outcomes WHERE churned IS NOT NULL
), kt AS (
  SELECT customer_id, max(observed_at) AS t FROM k GROUP BY customer_id
), outcome AS (
  SELECT k.customer_id, max(k.churned) AS label
  FROM k JOIN kt ON k.customer_id = kt.customer_id AND k.observed_at = kt.t
  GROUP BY k.customer_id HAVING min(k.churned) = max(k.churned)
), weeks AS (
  SELECT a.customer_id, a.account_manager, o.label,
         CAST(floor(epoch_us(a.arrived_at) / 86400000000.0) AS BIGINT) AS day
  FROM arrivals a LEFT JOIN outcome o ON a.customer_id = o.customer_id
)
SELECT account_manager,
       make_timestamptz(CAST((day - ((day - 4) % 7 + 7) % 7) AS BIGINT) * 86400000000) AS week_start,
       count(*) AS arrivals, count(label) AS with_outcome, count(*) FILTER (WHERE label = 1) AS churners,
       CASE WHEN count(label) > 0 THEN count(*) FILTER (WHERE label = 1) / CAST(count(label) AS DOUBLE) END AS churn_rate
FROM weeks GROUP BY 1, 2
