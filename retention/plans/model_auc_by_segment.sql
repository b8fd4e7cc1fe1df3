-- model_auc_by_segment: the expected result stated in DuckDB SQL over the retention tables.
WITH s AS (
  SELECT model_name, customer_id, scored_at, probability[2] AS score
  FROM score_log WHERE probability IS NOT NULL
), sm AS (
  SELECT model_name, customer_id, max(scored_at) AS t, count(*) AS n_scores
  FROM s GROUP BY model_name, customer_id
), latest_scores AS (
  SELECT sm.model_name, sm.customer_id, max(s.score) AS score, sm.t AS scored_at, sm.n_scores
  FROM sm JOIN s ON s.model_name = sm.model_name AND s.customer_id = sm.customer_id AND s.scored_at = sm.t
  GROUP BY sm.model_name, sm.customer_id, sm.t, sm.n_scores
), k AS (
  SELECT customer_id, churned, observed_at FROM churn_outcomes WHERE churned IS NOT NULL
), kt AS (
  SELECT customer_id, max(observed_at) AS t FROM k GROUP BY customer_id
), outcome AS (
  SELECT k.customer_id, max(k.churned) AS label
  FROM k JOIN kt ON k.customer_id = kt.customer_id AND k.observed_at = kt.t
  GROUP BY k.customer_id HAVING min(k.churned) = max(k.churned)
), bt0 AS (
  SELECT l.model_name, l.customer_id, l.score, o.label
  FROM latest_scores l JOIN outcome o ON l.customer_id = o.customer_id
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
), bt1 AS (
  SELECT b.model_name, a.account_manager, b.score, b.label FROM bt0 b JOIN arrivals a ON a.customer_id = b.customer_id
), g AS (
  SELECT model_name, account_manager, score, count(*) FILTER (WHERE label = 1) AS pos,
         count(*) FILTER (WHERE label = 0) AS neg
  FROM bt1 GROUP BY model_name, account_manager, score
), c AS (
  SELECT *, COALESCE(sum(neg) OVER (PARTITION BY model_name, account_manager ORDER BY score
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM g
)
SELECT model_name, account_manager, CAST(sum(pos + neg) AS BIGINT) AS n, CAST(sum(pos) AS BIGINT) AS churners,
       CASE WHEN sum(pos) > 0 AND sum(pos) < sum(pos + neg)
            THEN sum(pos * (neg_below + neg / 2.0)) / (sum(pos) * (sum(pos + neg) - sum(pos))) END AS auc
FROM c GROUP BY model_name, account_manager
