-- latest_scores: the expected result stated in DuckDB SQL over the retention tables.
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
)
SELECT model_name, customer_id, score, scored_at, n_scores FROM latest_scores
