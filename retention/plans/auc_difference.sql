-- auc_difference: the expected result stated in DuckDB SQL over the retention tables.
WITH scored AS (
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
)
SELECT * FROM bt
), both_models AS (
  SELECT f.customer_id, f.label, f.score AS f, l.score AS l
  FROM scored f JOIN scored l USING (customer_id) WHERE f.model_name = 'forest_v3' AND l.model_name = 'logit_v2'
), pairs AS (  -- every churner with every stayer
  SELECT c.customer_id AS churner, s.customer_id AS stayer,
         CASE WHEN c.f > s.f THEN 1 WHEN c.f = s.f THEN 0.5 ELSE 0 END AS f,
         CASE WHEN c.l > s.l THEN 1 WHEN c.l = s.l THEN 0.5 ELSE 0 END AS l
  FROM both_models c, both_models s WHERE c.label = 1 AND s.label = 0
), a AS (
  SELECT var_samp(d) AS a FROM (SELECT avg(f) - avg(l) AS d FROM pairs GROUP BY churner)
), b AS (
  SELECT var_samp(d) AS b FROM (SELECT avg(f) - avg(l) AS d FROM pairs GROUP BY stayer)
), total AS (
  SELECT count(*) AS customers, count(*) FILTER (label = 1) AS churners FROM both_models
), areas AS (
  SELECT avg(f) AS auc_forest, avg(l) AS auc_logit, avg(f) - avg(l) AS difference FROM pairs
), errors AS (
  SELECT CASE WHEN churners > 0 AND churners < customers
              THEN sqrt(a / churners + b / (customers - churners)) END AS std_error
  FROM total, a, b
)
SELECT customers, churners, auc_forest, auc_logit, difference, std_error,
       difference - 1.96 * std_error AS low, difference + 1.96 * std_error AS high
FROM total, areas, errors
