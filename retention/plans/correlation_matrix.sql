-- correlation_matrix: the expected result stated in DuckDB SQL over the retention tables.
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
), rows AS (
  SELECT * FROM clean WHERE location IS NOT NULL AND company IS NOT NULL
), lc AS (
  SELECT location, row_number() OVER (ORDER BY count(*) DESC, location COLLATE C) - 1 AS location_code
  FROM rows GROUP BY location
), cc AS (
  SELECT company, row_number() OVER (ORDER BY count(*) DESC, company COLLATE C) - 1 AS company_code
  FROM rows GROUP BY company
), coded AS (
  SELECT CAST(age AS DOUBLE) AS age, total_purchase, CAST(account_manager AS DOUBLE) AS account_manager,
         years, CAST(num_sites AS DOUBLE) AS num_sites, CAST(location_code AS DOUBLE) AS location_code,
         CAST(company_code AS DOUBLE) AS company_code, CAST(churn AS DOUBLE) AS churn
  FROM rows JOIN lc USING (location) JOIN cc USING (company)
)
SELECT 'age' AS feature_a, 'age' AS feature_b, CAST(CASE WHEN stddev_samp(age) > 0 THEN 1.0 END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'age' AS feature_a, 'total_purchase' AS feature_b, CAST(CASE WHEN stddev_samp(age) > 0 AND stddev_samp(total_purchase) > 0 THEN covar_samp(age, total_purchase) / (stddev_samp(age) * stddev_samp(total_purchase)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'age' AS feature_a, 'account_manager' AS feature_b, CAST(CASE WHEN stddev_samp(age) > 0 AND stddev_samp(account_manager) > 0 THEN covar_samp(age, account_manager) / (stddev_samp(age) * stddev_samp(account_manager)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'age' AS feature_a, 'years' AS feature_b, CAST(CASE WHEN stddev_samp(age) > 0 AND stddev_samp(years) > 0 THEN covar_samp(age, years) / (stddev_samp(age) * stddev_samp(years)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'age' AS feature_a, 'num_sites' AS feature_b, CAST(CASE WHEN stddev_samp(age) > 0 AND stddev_samp(num_sites) > 0 THEN covar_samp(age, num_sites) / (stddev_samp(age) * stddev_samp(num_sites)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'age' AS feature_a, 'location_code' AS feature_b, CAST(CASE WHEN stddev_samp(age) > 0 AND stddev_samp(location_code) > 0 THEN covar_samp(age, location_code) / (stddev_samp(age) * stddev_samp(location_code)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'age' AS feature_a, 'company_code' AS feature_b, CAST(CASE WHEN stddev_samp(age) > 0 AND stddev_samp(company_code) > 0 THEN covar_samp(age, company_code) / (stddev_samp(age) * stddev_samp(company_code)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'age' AS feature_a, 'churn' AS feature_b, CAST(CASE WHEN stddev_samp(age) > 0 AND stddev_samp(churn) > 0 THEN covar_samp(age, churn) / (stddev_samp(age) * stddev_samp(churn)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'total_purchase' AS feature_a, 'age' AS feature_b, CAST(CASE WHEN stddev_samp(total_purchase) > 0 AND stddev_samp(age) > 0 THEN covar_samp(total_purchase, age) / (stddev_samp(total_purchase) * stddev_samp(age)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'total_purchase' AS feature_a, 'total_purchase' AS feature_b, CAST(CASE WHEN stddev_samp(total_purchase) > 0 THEN 1.0 END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'total_purchase' AS feature_a, 'account_manager' AS feature_b, CAST(CASE WHEN stddev_samp(total_purchase) > 0 AND stddev_samp(account_manager) > 0 THEN covar_samp(total_purchase, account_manager) / (stddev_samp(total_purchase) * stddev_samp(account_manager)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'total_purchase' AS feature_a, 'years' AS feature_b, CAST(CASE WHEN stddev_samp(total_purchase) > 0 AND stddev_samp(years) > 0 THEN covar_samp(total_purchase, years) / (stddev_samp(total_purchase) * stddev_samp(years)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'total_purchase' AS feature_a, 'num_sites' AS feature_b, CAST(CASE WHEN stddev_samp(total_purchase) > 0 AND stddev_samp(num_sites) > 0 THEN covar_samp(total_purchase, num_sites) / (stddev_samp(total_purchase) * stddev_samp(num_sites)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'total_purchase' AS feature_a, 'location_code' AS feature_b, CAST(CASE WHEN stddev_samp(total_purchase) > 0 AND stddev_samp(location_code) > 0 THEN covar_samp(total_purchase, location_code) / (stddev_samp(total_purchase) * stddev_samp(location_code)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'total_purchase' AS feature_a, 'company_code' AS feature_b, CAST(CASE WHEN stddev_samp(total_purchase) > 0 AND stddev_samp(company_code) > 0 THEN covar_samp(total_purchase, company_code) / (stddev_samp(total_purchase) * stddev_samp(company_code)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'total_purchase' AS feature_a, 'churn' AS feature_b, CAST(CASE WHEN stddev_samp(total_purchase) > 0 AND stddev_samp(churn) > 0 THEN covar_samp(total_purchase, churn) / (stddev_samp(total_purchase) * stddev_samp(churn)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'account_manager' AS feature_a, 'age' AS feature_b, CAST(CASE WHEN stddev_samp(account_manager) > 0 AND stddev_samp(age) > 0 THEN covar_samp(account_manager, age) / (stddev_samp(account_manager) * stddev_samp(age)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'account_manager' AS feature_a, 'total_purchase' AS feature_b, CAST(CASE WHEN stddev_samp(account_manager) > 0 AND stddev_samp(total_purchase) > 0 THEN covar_samp(account_manager, total_purchase) / (stddev_samp(account_manager) * stddev_samp(total_purchase)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'account_manager' AS feature_a, 'account_manager' AS feature_b, CAST(CASE WHEN stddev_samp(account_manager) > 0 THEN 1.0 END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'account_manager' AS feature_a, 'years' AS feature_b, CAST(CASE WHEN stddev_samp(account_manager) > 0 AND stddev_samp(years) > 0 THEN covar_samp(account_manager, years) / (stddev_samp(account_manager) * stddev_samp(years)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'account_manager' AS feature_a, 'num_sites' AS feature_b, CAST(CASE WHEN stddev_samp(account_manager) > 0 AND stddev_samp(num_sites) > 0 THEN covar_samp(account_manager, num_sites) / (stddev_samp(account_manager) * stddev_samp(num_sites)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'account_manager' AS feature_a, 'location_code' AS feature_b, CAST(CASE WHEN stddev_samp(account_manager) > 0 AND stddev_samp(location_code) > 0 THEN covar_samp(account_manager, location_code) / (stddev_samp(account_manager) * stddev_samp(location_code)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'account_manager' AS feature_a, 'company_code' AS feature_b, CAST(CASE WHEN stddev_samp(account_manager) > 0 AND stddev_samp(company_code) > 0 THEN covar_samp(account_manager, company_code) / (stddev_samp(account_manager) * stddev_samp(company_code)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'account_manager' AS feature_a, 'churn' AS feature_b, CAST(CASE WHEN stddev_samp(account_manager) > 0 AND stddev_samp(churn) > 0 THEN covar_samp(account_manager, churn) / (stddev_samp(account_manager) * stddev_samp(churn)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'years' AS feature_a, 'age' AS feature_b, CAST(CASE WHEN stddev_samp(years) > 0 AND stddev_samp(age) > 0 THEN covar_samp(years, age) / (stddev_samp(years) * stddev_samp(age)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'years' AS feature_a, 'total_purchase' AS feature_b, CAST(CASE WHEN stddev_samp(years) > 0 AND stddev_samp(total_purchase) > 0 THEN covar_samp(years, total_purchase) / (stddev_samp(years) * stddev_samp(total_purchase)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'years' AS feature_a, 'account_manager' AS feature_b, CAST(CASE WHEN stddev_samp(years) > 0 AND stddev_samp(account_manager) > 0 THEN covar_samp(years, account_manager) / (stddev_samp(years) * stddev_samp(account_manager)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'years' AS feature_a, 'years' AS feature_b, CAST(CASE WHEN stddev_samp(years) > 0 THEN 1.0 END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'years' AS feature_a, 'num_sites' AS feature_b, CAST(CASE WHEN stddev_samp(years) > 0 AND stddev_samp(num_sites) > 0 THEN covar_samp(years, num_sites) / (stddev_samp(years) * stddev_samp(num_sites)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'years' AS feature_a, 'location_code' AS feature_b, CAST(CASE WHEN stddev_samp(years) > 0 AND stddev_samp(location_code) > 0 THEN covar_samp(years, location_code) / (stddev_samp(years) * stddev_samp(location_code)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'years' AS feature_a, 'company_code' AS feature_b, CAST(CASE WHEN stddev_samp(years) > 0 AND stddev_samp(company_code) > 0 THEN covar_samp(years, company_code) / (stddev_samp(years) * stddev_samp(company_code)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'years' AS feature_a, 'churn' AS feature_b, CAST(CASE WHEN stddev_samp(years) > 0 AND stddev_samp(churn) > 0 THEN covar_samp(years, churn) / (stddev_samp(years) * stddev_samp(churn)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'num_sites' AS feature_a, 'age' AS feature_b, CAST(CASE WHEN stddev_samp(num_sites) > 0 AND stddev_samp(age) > 0 THEN covar_samp(num_sites, age) / (stddev_samp(num_sites) * stddev_samp(age)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'num_sites' AS feature_a, 'total_purchase' AS feature_b, CAST(CASE WHEN stddev_samp(num_sites) > 0 AND stddev_samp(total_purchase) > 0 THEN covar_samp(num_sites, total_purchase) / (stddev_samp(num_sites) * stddev_samp(total_purchase)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'num_sites' AS feature_a, 'account_manager' AS feature_b, CAST(CASE WHEN stddev_samp(num_sites) > 0 AND stddev_samp(account_manager) > 0 THEN covar_samp(num_sites, account_manager) / (stddev_samp(num_sites) * stddev_samp(account_manager)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'num_sites' AS feature_a, 'years' AS feature_b, CAST(CASE WHEN stddev_samp(num_sites) > 0 AND stddev_samp(years) > 0 THEN covar_samp(num_sites, years) / (stddev_samp(num_sites) * stddev_samp(years)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'num_sites' AS feature_a, 'num_sites' AS feature_b, CAST(CASE WHEN stddev_samp(num_sites) > 0 THEN 1.0 END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'num_sites' AS feature_a, 'location_code' AS feature_b, CAST(CASE WHEN stddev_samp(num_sites) > 0 AND stddev_samp(location_code) > 0 THEN covar_samp(num_sites, location_code) / (stddev_samp(num_sites) * stddev_samp(location_code)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'num_sites' AS feature_a, 'company_code' AS feature_b, CAST(CASE WHEN stddev_samp(num_sites) > 0 AND stddev_samp(company_code) > 0 THEN covar_samp(num_sites, company_code) / (stddev_samp(num_sites) * stddev_samp(company_code)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'num_sites' AS feature_a, 'churn' AS feature_b, CAST(CASE WHEN stddev_samp(num_sites) > 0 AND stddev_samp(churn) > 0 THEN covar_samp(num_sites, churn) / (stddev_samp(num_sites) * stddev_samp(churn)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'location_code' AS feature_a, 'age' AS feature_b, CAST(CASE WHEN stddev_samp(location_code) > 0 AND stddev_samp(age) > 0 THEN covar_samp(location_code, age) / (stddev_samp(location_code) * stddev_samp(age)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'location_code' AS feature_a, 'total_purchase' AS feature_b, CAST(CASE WHEN stddev_samp(location_code) > 0 AND stddev_samp(total_purchase) > 0 THEN covar_samp(location_code, total_purchase) / (stddev_samp(location_code) * stddev_samp(total_purchase)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'location_code' AS feature_a, 'account_manager' AS feature_b, CAST(CASE WHEN stddev_samp(location_code) > 0 AND stddev_samp(account_manager) > 0 THEN covar_samp(location_code, account_manager) / (stddev_samp(location_code) * stddev_samp(account_manager)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'location_code' AS feature_a, 'years' AS feature_b, CAST(CASE WHEN stddev_samp(location_code) > 0 AND stddev_samp(years) > 0 THEN covar_samp(location_code, years) / (stddev_samp(location_code) * stddev_samp(years)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'location_code' AS feature_a, 'num_sites' AS feature_b, CAST(CASE WHEN stddev_samp(location_code) > 0 AND stddev_samp(num_sites) > 0 THEN covar_samp(location_code, num_sites) / (stddev_samp(location_code) * stddev_samp(num_sites)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'location_code' AS feature_a, 'location_code' AS feature_b, CAST(CASE WHEN stddev_samp(location_code) > 0 THEN 1.0 END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'location_code' AS feature_a, 'company_code' AS feature_b, CAST(CASE WHEN stddev_samp(location_code) > 0 AND stddev_samp(company_code) > 0 THEN covar_samp(location_code, company_code) / (stddev_samp(location_code) * stddev_samp(company_code)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'location_code' AS feature_a, 'churn' AS feature_b, CAST(CASE WHEN stddev_samp(location_code) > 0 AND stddev_samp(churn) > 0 THEN covar_samp(location_code, churn) / (stddev_samp(location_code) * stddev_samp(churn)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'company_code' AS feature_a, 'age' AS feature_b, CAST(CASE WHEN stddev_samp(company_code) > 0 AND stddev_samp(age) > 0 THEN covar_samp(company_code, age) / (stddev_samp(company_code) * stddev_samp(age)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'company_code' AS feature_a, 'total_purchase' AS feature_b, CAST(CASE WHEN stddev_samp(company_code) > 0 AND stddev_samp(total_purchase) > 0 THEN covar_samp(company_code, total_purchase) / (stddev_samp(company_code) * stddev_samp(total_purchase)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'company_code' AS feature_a, 'account_manager' AS feature_b, CAST(CASE WHEN stddev_samp(company_code) > 0 AND stddev_samp(account_manager) > 0 THEN covar_samp(company_code, account_manager) / (stddev_samp(company_code) * stddev_samp(account_manager)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'company_code' AS feature_a, 'years' AS feature_b, CAST(CASE WHEN stddev_samp(company_code) > 0 AND stddev_samp(years) > 0 THEN covar_samp(company_code, years) / (stddev_samp(company_code) * stddev_samp(years)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'company_code' AS feature_a, 'num_sites' AS feature_b, CAST(CASE WHEN stddev_samp(company_code) > 0 AND stddev_samp(num_sites) > 0 THEN covar_samp(company_code, num_sites) / (stddev_samp(company_code) * stddev_samp(num_sites)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'company_code' AS feature_a, 'location_code' AS feature_b, CAST(CASE WHEN stddev_samp(company_code) > 0 AND stddev_samp(location_code) > 0 THEN covar_samp(company_code, location_code) / (stddev_samp(company_code) * stddev_samp(location_code)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'company_code' AS feature_a, 'company_code' AS feature_b, CAST(CASE WHEN stddev_samp(company_code) > 0 THEN 1.0 END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'company_code' AS feature_a, 'churn' AS feature_b, CAST(CASE WHEN stddev_samp(company_code) > 0 AND stddev_samp(churn) > 0 THEN covar_samp(company_code, churn) / (stddev_samp(company_code) * stddev_samp(churn)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'churn' AS feature_a, 'age' AS feature_b, CAST(CASE WHEN stddev_samp(churn) > 0 AND stddev_samp(age) > 0 THEN covar_samp(churn, age) / (stddev_samp(churn) * stddev_samp(age)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'churn' AS feature_a, 'total_purchase' AS feature_b, CAST(CASE WHEN stddev_samp(churn) > 0 AND stddev_samp(total_purchase) > 0 THEN covar_samp(churn, total_purchase) / (stddev_samp(churn) * stddev_samp(total_purchase)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'churn' AS feature_a, 'account_manager' AS feature_b, CAST(CASE WHEN stddev_samp(churn) > 0 AND stddev_samp(account_manager) > 0 THEN covar_samp(churn, account_manager) / (stddev_samp(churn) * stddev_samp(account_manager)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'churn' AS feature_a, 'years' AS feature_b, CAST(CASE WHEN stddev_samp(churn) > 0 AND stddev_samp(years) > 0 THEN covar_samp(churn, years) / (stddev_samp(churn) * stddev_samp(years)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'churn' AS feature_a, 'num_sites' AS feature_b, CAST(CASE WHEN stddev_samp(churn) > 0 AND stddev_samp(num_sites) > 0 THEN covar_samp(churn, num_sites) / (stddev_samp(churn) * stddev_samp(num_sites)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'churn' AS feature_a, 'location_code' AS feature_b, CAST(CASE WHEN stddev_samp(churn) > 0 AND stddev_samp(location_code) > 0 THEN covar_samp(churn, location_code) / (stddev_samp(churn) * stddev_samp(location_code)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'churn' AS feature_a, 'company_code' AS feature_b, CAST(CASE WHEN stddev_samp(churn) > 0 AND stddev_samp(company_code) > 0 THEN covar_samp(churn, company_code) / (stddev_samp(churn) * stddev_samp(company_code)) END AS DOUBLE) AS corr FROM coded
UNION ALL
SELECT 'churn' AS feature_a, 'churn' AS feature_b, CAST(CASE WHEN stddev_samp(churn) > 0 THEN 1.0 END AS DOUBLE) AS corr FROM coded
