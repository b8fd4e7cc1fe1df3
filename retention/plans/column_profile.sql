-- column_profile: the expected result stated in DuckDB SQL over the retention tables.
WITH numbers AS (
  SELECT 'age' AS "column", CAST(age AS DOUBLE) AS x FROM churn_history
  UNION ALL SELECT 'total_purchase' AS "column", CAST(total_purchase AS DOUBLE) AS x FROM churn_history
  UNION ALL SELECT 'account_manager' AS "column", CAST(account_manager AS DOUBLE) AS x FROM churn_history
  UNION ALL SELECT 'years' AS "column", CAST(years AS DOUBLE) AS x FROM churn_history
  UNION ALL SELECT 'num_sites' AS "column", CAST(num_sites AS DOUBLE) AS x FROM churn_history
  UNION ALL SELECT 'churn' AS "column", CAST(churn AS DOUBLE) AS x FROM churn_history
), texts AS (
  SELECT 'name' AS "column", name AS x FROM churn_history
  UNION ALL SELECT 'location' AS "column", location AS x FROM churn_history
  UNION ALL SELECT 'company' AS "column", company AS x FROM churn_history
)
SELECT "column", count(*) FILTER (x IS NULL) AS nulls, count(*) FILTER (isnan(x)) AS nans,
       count(DISTINCT x) FILTER (NOT isnan(x)) AS distinct_values,
       min(x) FILTER (NOT isnan(x)) AS min, max(x) FILTER (NOT isnan(x)) AS max,
       avg(x) FILTER (NOT isnan(x)) AS mean, stddev_samp(x) FILTER (NOT isnan(x)) AS stddev,
       CAST(NULL AS INTEGER) AS max_length
FROM numbers GROUP BY "column"
UNION ALL
SELECT "column", count(*) FILTER (x IS NULL), 0, count(DISTINCT x), NULL, NULL, NULL, NULL, CAST(max(length(x)) AS INTEGER)
FROM texts GROUP BY "column"
