WITH exports AS (
  SELECT DISTINCT customer_id, extracted_at, name, age, total_purchase, account_manager, years, num_sites,
         location, company, churn
  FROM churn_history
), compared AS (
  SELECT *, row_number() OVER w AS place,
         list_filter([
           CASE WHEN name IS DISTINCT FROM lag(name) OVER w THEN 'name' END,
           CASE WHEN age IS DISTINCT FROM lag(age) OVER w THEN 'age' END,
           CASE WHEN total_purchase IS DISTINCT FROM lag(total_purchase) OVER w THEN 'total_purchase' END,
           CASE WHEN account_manager IS DISTINCT FROM lag(account_manager) OVER w THEN 'account_manager' END,
           CASE WHEN years IS DISTINCT FROM lag(years) OVER w THEN 'years' END,
           CASE WHEN num_sites IS DISTINCT FROM lag(num_sites) OVER w THEN 'num_sites' END,
           CASE WHEN location IS DISTINCT FROM lag(location) OVER w THEN 'location' END,
           CASE WHEN company IS DISTINCT FROM lag(company) OVER w THEN 'company' END,
           CASE WHEN churn IS DISTINCT FROM lag(churn) OVER w THEN 'churn' END], lambda x: x IS NOT NULL) AS differing
  FROM exports
  WINDOW w AS (PARTITION BY customer_id ORDER BY extracted_at)
), numbered AS (
  SELECT *, sum(CASE WHEN place = 1 OR len(differing) > 0 THEN 1 ELSE 0 END)
              OVER (PARTITION BY customer_id ORDER BY extracted_at) AS version
  FROM compared
), versions AS (
  SELECT customer_id, version, min(extracted_at) AS valid_from, count(*) AS exports,
         CASE WHEN version = 1 THEN []::VARCHAR[] ELSE arg_min(differing, extracted_at) END AS changed,
         min_by(struct_pack(name, age, total_purchase, account_manager, years, num_sites, location, company, churn),
                extracted_at) AS held
  FROM numbered
  GROUP BY customer_id, version
)
SELECT customer_id, version::INTEGER AS version, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY version) AS valid_to, exports, changed,
       held.name, held.age, held.total_purchase, held.account_manager, held.years, held.num_sites, held.location,
       held.company, held.churn
FROM versions
