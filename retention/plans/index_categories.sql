-- index_categories: the expected result stated in DuckDB SQL over the retention tables.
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
), vals AS (
  SELECT 'location' AS "column", location AS value FROM clean WHERE location IS NOT NULL
  UNION ALL SELECT 'company', company FROM clean WHERE company IS NOT NULL
), counts AS (
  SELECT "column", value, count(*) AS n FROM vals GROUP BY ALL
)
SELECT "column", value, n,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value COLLATE C) - 1 AS INTEGER) AS code
FROM counts
