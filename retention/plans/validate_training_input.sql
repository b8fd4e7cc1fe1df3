-- validate_training_input: the expected result stated in DuckDB SQL over the retention tables.
WITH counted AS (
  SELECT *, count(*) OVER (PARTITION BY customer_id) AS n_rows,
         row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC) AS rn
  FROM churn_history
), assessed AS (
  SELECT customer_id, extracted_at, n_rows,
         CASE WHEN NOT COALESCE(age IS NOT NULL
    AND total_purchase IS NOT NULL AND NOT isnan(total_purchase)
    AND account_manager IS NOT NULL
    AND years IS NOT NULL AND NOT isnan(years)
    AND num_sites IS NOT NULL, FALSE) THEN 'missing_feature'
              WHEN churn IS NULL OR churn NOT IN (0, 1) THEN 'invalid_label' END AS reason
  FROM counted WHERE rn = 1
)
SELECT customer_id, extracted_at, reason, n_rows FROM assessed WHERE reason IS NOT NULL
