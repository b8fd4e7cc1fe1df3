-- class_histogram: the expected result stated in DuckDB SQL over the retention tables.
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
), long AS (
  SELECT 'age' AS feature, churn, CAST(age AS DOUBLE) AS x FROM clean
  UNION ALL SELECT 'total_purchase', churn, total_purchase FROM clean
  UNION ALL SELECT 'years', churn, years FROM clean
  UNION ALL SELECT 'num_sites', churn, CAST(num_sites AS DOUBLE) FROM clean
), r0 AS (
  SELECT feature, churn, min(x) AS lo0, max(x) AS hi0 FROM long GROUP BY feature, churn
), r AS (
  SELECT feature, churn,
         CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
         CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi
  FROM r0
), rw AS (
  SELECT *, (hi - lo) / 10.0 AS w FROM r
), binned AS (
  SELECT l.feature, l.churn, CAST(least(floor((l.x - rw.lo) / rw.w) + 1, 10) AS INTEGER) AS bin
  FROM long l JOIN rw ON l.feature = rw.feature AND l.churn = rw.churn
), counts AS (
  SELECT feature, churn, bin, count(*) AS n FROM binned GROUP BY ALL
)
SELECT rw.feature, rw.churn, CAST(b.range AS INTEGER) AS bin,
       rw.lo + (b.range - 1) * rw.w AS lower, rw.lo + b.range * rw.w AS upper,
       COALESCE(c.n, 0) AS n
FROM rw CROSS JOIN range(1, 11) b
LEFT JOIN counts c ON c.feature = rw.feature AND c.churn = rw.churn AND c.bin = b.range
