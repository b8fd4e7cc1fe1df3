-- feature_drift: the expected result stated in DuckDB SQL over the retention tables.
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
  SELECT *, date_trunc('week', arrived_at) AS week_start FROM new_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ingested_at) = 1
), train AS (
  SELECT 'age' AS feature, CAST(age AS DOUBLE) AS v FROM clean
  UNION ALL SELECT 'total_purchase' AS feature, CAST(total_purchase AS DOUBLE) AS v FROM clean
  UNION ALL SELECT 'account_manager' AS feature, CAST(account_manager AS DOUBLE) AS v FROM clean
  UNION ALL SELECT 'years' AS feature, CAST(years AS DOUBLE) AS v FROM clean
  UNION ALL SELECT 'num_sites' AS feature, CAST(num_sites AS DOUBLE) AS v FROM clean
), weekly AS (
  SELECT week_start, 'age' AS feature, CAST(age AS DOUBLE) AS v FROM arrivals
  UNION ALL SELECT week_start, 'total_purchase' AS feature, CAST(total_purchase AS DOUBLE) AS v FROM arrivals
  UNION ALL SELECT week_start, 'account_manager' AS feature, CAST(account_manager AS DOUBLE) AS v FROM arrivals
  UNION ALL SELECT week_start, 'years' AS feature, CAST(years AS DOUBLE) AS v FROM arrivals
  UNION ALL SELECT week_start, 'num_sites' AS feature, CAST(num_sites AS DOUBLE) AS v FROM arrivals
), train_values AS (
  SELECT feature, v AS x, count(*) AS n FROM train GROUP BY ALL
), week_values AS (
  SELECT week_start, feature, v AS x, count(*) AS n FROM weekly WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY ALL
), points AS (  -- every week at every number that occurs on either side
  SELECT w.week_start, x.feature, x.x
  FROM (SELECT DISTINCT week_start FROM arrivals) w,
       (SELECT feature, x FROM train_values UNION SELECT feature, x FROM week_values) x
), shares AS (
  SELECT p.week_start, p.feature,
         sum(coalesce(t.n, 0)) OVER up / nullif(sum(coalesce(t.n, 0)) OVER whole, 0) AS train_share,
         sum(coalesce(w.n, 0)) OVER up / nullif(sum(coalesce(w.n, 0)) OVER whole, 0) AS week_share
  FROM points p LEFT JOIN train_values t USING (feature, x) LEFT JOIN week_values w USING (week_start, feature, x)
  WINDOW up AS (PARTITION BY p.week_start, p.feature ORDER BY p.x), whole AS (PARTITION BY p.week_start, p.feature)
), distances AS (
  SELECT week_start, feature, max(abs(train_share - week_share)) AS distance FROM shares GROUP BY ALL
), trained AS (
  SELECT feature, avg(v) AS mean, stddev_samp(v) AS sd FROM train GROUP BY feature
), weeks AS (
  SELECT week_start, feature, count(*) AS customers, count(*) FILTER (v IS NULL OR isnan(v)) AS missing,
         avg(v) FILTER (NOT isnan(v)) AS mean
  FROM weekly GROUP BY ALL
)
SELECT w.week_start, w.feature, w.customers, w.missing, d.distance, (w.mean - t.mean) / nullif(t.sd, 0) AS shift
FROM weeks w LEFT JOIN trained t USING (feature) LEFT JOIN distances d USING (week_start, feature)
