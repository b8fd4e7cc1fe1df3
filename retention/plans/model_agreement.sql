-- model_agreement: the expected result stated in DuckDB SQL over the retention tables.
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
), ranked AS (
  SELECT model_name, customer_id,
         row_number() OVER (PARTITION BY model_name ORDER BY score DESC, customer_id) AS r,
         count(*) OVER (PARTITION BY model_name) AS n
  FROM latest_scores WHERE model_name IN ('forest_v3', 'logit_v2')
), per AS (
  SELECT customer_id,
         count(*) FILTER (WHERE model_name = 'forest_v3') AS a,
         count(*) FILTER (WHERE model_name = 'logit_v2') AS b,
         count(*) FILTER (WHERE model_name = 'forest_v3' AND r <= n // 2) AS ta,
         count(*) FILTER (WHERE model_name = 'logit_v2' AND r <= n // 2) AS tb
  FROM ranked GROUP BY customer_id
), weeks AS (
  SELECT a.customer_id, CAST(floor(epoch_us(a.arrived_at) / 86400000000.0) AS BIGINT) AS day,
         p.ta, p.tb
  FROM arrivals a JOIN per p ON a.customer_id = p.customer_id
  WHERE p.a > 0 AND p.b > 0
), counts AS (
  SELECT make_timestamptz(CAST((day - ((day - 4) % 7 + 7) % 7) AS BIGINT) * 86400000000) AS week_start,
         count(*) AS customers,
         count(*) FILTER (WHERE ta > 0) AS targeted_forest_v3,
         count(*) FILTER (WHERE tb > 0) AS targeted_logit_v2,
         count(*) FILTER (WHERE ta > 0 AND tb > 0) AS targeted_both
  FROM weeks GROUP BY 1
)
SELECT *, CASE WHEN targeted_forest_v3 + targeted_logit_v2 - targeted_both > 0
               THEN targeted_both / CAST(targeted_forest_v3 + targeted_logit_v2 - targeted_both AS DOUBLE) END AS agreement
FROM counts
