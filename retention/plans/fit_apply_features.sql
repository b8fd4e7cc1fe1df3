-- fit_apply_features: the expected result stated in DuckDB SQL over the retention tables.
WITH latest AS (
  SELECT * FROM churn_history
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC) = 1
), clean AS (
  SELECT customer_id, name, age, total_purchase, account_manager, years, num_sites,
         location, company, churn, CAST(churn AS DOUBLE) AS label, extracted_at
  FROM latest
  WHERE age IS NOT NULL
    AND total_purchase IS NOT NULL AND NOT isnan(total_purchase)
    AND account_manager IS NOT NULL
    AND years IS NOT NULL AND NOT isnan(years)
    AND num_sites IS NOT NULL
    AND churn IN (0, 1)
), arrivals AS (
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
), sd AS (
  SELECT stddev_samp(age) AS s_age, stddev_samp(total_purchase) AS s_tp, stddev_samp(account_manager) AS s_am,
         stddev_samp(years) AS s_y, stddev_samp(num_sites) AS s_ns
  FROM clean
)
SELECT customer_id, [CASE WHEN COALESCE(s_age, 0) = 0 THEN 0.0 ELSE age / s_age END, CASE WHEN COALESCE(s_tp, 0) = 0 THEN 0.0 ELSE total_purchase / s_tp END, CASE WHEN COALESCE(s_am, 0) = 0 THEN 0.0 ELSE account_manager / s_am END, CASE WHEN COALESCE(s_y, 0) = 0 THEN 0.0 ELSE years / s_y END, CASE WHEN COALESCE(s_ns, 0) = 0 THEN 0.0 ELSE num_sites / s_ns END] AS features FROM (SELECT * FROM arrivals WHERE valid) CROSS JOIN sd
