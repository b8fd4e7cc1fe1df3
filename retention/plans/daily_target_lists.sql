-- daily_target_lists: the expected result stated in DuckDB SQL over the retention tables.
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
), joined AS (
  SELECT CAST(to_timestamp(floor(epoch_us(a.arrived_at) / 86400000000.0) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
         a.customer_id, a.name, l.score
  FROM arrivals a JOIN latest_scores l ON a.customer_id = l.customer_id AND l.model_name = 'forest_v3'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY score DESC, customer_id) AS rank,
         count(*) OVER (PARTITION BY day) AS n
  FROM joined
)
SELECT day, rank, customer_id, name, score FROM ranked WHERE rank <= n // 2
