-- decile_churn_rate: the expected result stated in DuckDB SQL over the retention tables.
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
), bt AS (
  SELECT l.model_name, l.customer_id, l.score, o.label
  FROM latest_scores l JOIN outcome o ON l.customer_id = o.customer_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY score DESC, customer_id) AS r,
         count(*) OVER (PARTITION BY model_name) AS n,
         count(*) FILTER (WHERE label = 1) OVER (PARTITION BY model_name) AS p,
         count(*) FILTER (WHERE score > 0.5) OVER (PARTITION BY model_name) AS predicted_total
  FROM bt
), models AS (
  SELECT DISTINCT model_name, n, p, predicted_total FROM ranked
), dgrid AS (
  SELECT m.*, CAST(d.range AS INTEGER) AS d FROM models m CROSS JOIN range(1, 11) d
), tallies AS (
  SELECT g.model_name, g.d, CAST(10 * g.d AS INTEGER) AS decile, g.n, g.p, g.predicted_total,
         CAST(floor(g.d * g.n / 10) AS BIGINT) AS prefix_rows,
         count(r.r) FILTER (WHERE r.label = 1) AS cum_churners,
         count(r.r) FILTER (WHERE r.score > 0.5) AS cum_predicted,
         count(r.r) FILTER (WHERE r.score > 0.5 AND r.label = 1) AS cum_tp,
         count(r.r) FILTER (WHERE r.score > 0.5 AND r.label = 0) AS cum_fp,
         count(r.r) FILTER (WHERE r.score <= 0.5 AND r.label = 1) AS cum_fn
  FROM dgrid g LEFT JOIN ranked r ON r.model_name = g.model_name AND 10 * r.r <= g.d * g.n
  GROUP BY g.model_name, g.d, g.n, g.p, g.predicted_total
), steps AS (
  SELECT *, cum_churners - COALESCE(lag(cum_churners) OVER (PARTITION BY model_name ORDER BY d), 0) AS churners
  FROM tallies
), rates AS (
  SELECT *, CAST(round(CAST(CAST(CAST(100 * churners AS DOUBLE) / (CAST(n AS DOUBLE) / 10) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS churn_pct FROM steps
), rated AS (
  SELECT *, sum(churn_pct) OVER (PARTITION BY model_name ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS churn_pct_running_sum
  FROM rates
), gains AS (
  SELECT model_name, decile, cum_churners, churn_pct, churn_pct_running_sum,
         CASE WHEN p > 0 THEN CAST(round(CAST(CAST(CAST(100 * cum_churners AS DOUBLE) / p AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) END AS gain,
         CASE WHEN p > 0 THEN CAST(round(CAST(CAST(CAST(round(CAST(CAST(CAST(100 * cum_churners AS DOUBLE) / p AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) / (d * 10.0) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) END AS lift,
         CAST(d * 10 AS DOUBLE) AS random_gain, CAST(1.0 AS DOUBLE) AS random_lift
  FROM rated
)
SELECT model_name, decile, churn_pct, churn_pct_running_sum FROM rated
