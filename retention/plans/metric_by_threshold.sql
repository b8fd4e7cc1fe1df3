-- metric_by_threshold: the expected result stated in DuckDB SQL over the retention tables.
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
), grid AS (
  SELECT CAST(range AS INTEGER) AS i, CAST(range AS DOUBLE) / 20 AS threshold FROM range(0, 11)
), cnt AS (
  SELECT b.model_name, g.i, g.threshold,
         count(*) FILTER (WHERE b.score > g.threshold AND b.label = 1) AS tp,
         count(*) FILTER (WHERE b.score > g.threshold AND b.label = 0) AS fp,
         count(*) FILTER (WHERE b.score <= g.threshold AND b.label = 1) AS fn,
         count(*) FILTER (WHERE b.score <= g.threshold AND b.label = 0) AS tn,
         count(*) AS n, count(*) FILTER (WHERE b.label = 1) AS p
  FROM bt b CROSS JOIN grid g
  GROUP BY b.model_name, g.i, g.threshold
), metrics AS (
  SELECT model_name, i, threshold, tp, fp, fn, tn, n, p,
         (tp + tn) / CAST(n AS DOUBLE) AS accuracy,
         CASE WHEN tp + fp = 0 THEN 1.0 ELSE tp / CAST(tp + fp AS DOUBLE) END AS precision,
         CASE WHEN tp + fn = 0 THEN NULL ELSE tp / CAST(tp + fn AS DOUBLE) END AS recall,
         CASE WHEN tn + fp = 0 THEN NULL ELSE tn / CAST(tn + fp AS DOUBLE) END AS tnr,
         CASE WHEN tn + fp = 0 THEN NULL ELSE fp / CAST(tn + fp AS DOUBLE) END AS fpr
  FROM cnt
), sweep AS (
  SELECT model_name, i, threshold, tp, fp, fn, tn, accuracy, precision, recall,
         CASE WHEN recall IS NULL THEN NULL WHEN precision + recall = 0 THEN 0.0
              ELSE 2.0 * precision * recall / (precision + recall) END AS f1,
         recall AS tpr, tnr, fpr, n, p
  FROM metrics
)
SELECT model_name, threshold, 'sensitivity' AS metric, tpr AS value FROM sweep
UNION ALL SELECT model_name, threshold, 'specificity', tnr FROM sweep
UNION ALL SELECT model_name, threshold, 'precision', precision FROM sweep
UNION ALL SELECT model_name, threshold, 'recall', recall FROM sweep
UNION ALL SELECT model_name, threshold, 'f1', f1 FROM sweep
