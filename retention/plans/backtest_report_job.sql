-- backtest_report_job: the expected result stated in DuckDB SQL over the retention tables.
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
), marked AS (
  SELECT model_name, i, n, p,
         sign(CAST(tp AS HUGEINT) * (n - p) - CAST(tn AS HUGEINT) * p) AS s,
         lead(sign(CAST(tp AS HUGEINT) * (n - p) - CAST(tn AS HUGEINT) * p)) OVER (PARTITION BY model_name ORDER BY i) AS s_next
  FROM sweep
), cut AS (
  SELECT model_name,
         min(i) FILTER (WHERE s_next IS NOT NULL AND s <> s_next AND p > 0 AND p < n) AS i
  FROM marked GROUP BY model_name
), anchor AS (
  SELECT c.model_name, (SELECT max(i) FROM cut WHERE model_name = 'forest_v3') AS anchor_i FROM cut c
), at_cut AS (
  SELECT a.model_name, CAST(a.anchor_i AS DOUBLE) / 20 AS threshold, w.*
  EXCLUDE (model_name, threshold)
  FROM anchor a LEFT JOIN sweep w ON w.model_name = a.model_name AND w.i = a.anchor_i
), g AS (
  SELECT model_name, score, count(*) FILTER (WHERE label = 1) AS pos,
         count(*) FILTER (WHERE label = 0) AS neg
  FROM bt GROUP BY model_name, score
), c AS (
  SELECT *, COALESCE(sum(neg) OVER (PARTITION BY model_name ORDER BY score
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM g
), auc AS (
  SELECT model_name, CAST(sum(pos + neg) AS BIGINT) AS n, CAST(sum(pos) AS BIGINT) AS churners,
         CASE WHEN sum(pos) > 0 AND sum(pos) < sum(pos + neg)
              THEN sum(pos * (neg_below + neg / 2.0)) / (sum(pos) * (sum(pos + neg) - sum(pos))) END AS auc
  FROM c GROUP BY model_name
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
)
SELECT a.model_name, u.n, u.churners, u.auc, a.threshold AS cutoff,
       a.accuracy, a.precision, a.recall, a.f1,
       (SELECT CASE WHEN s.p > 0 THEN CAST(100 * s.cum_churners AS DOUBLE) / s.p END FROM steps s WHERE s.model_name = a.model_name AND s.d = 1) AS gain_10,
       (SELECT CASE WHEN s.p > 0 THEN CAST(100 * s.cum_churners AS DOUBLE) / s.p END FROM steps s WHERE s.model_name = a.model_name AND s.d = 5) AS gain_50
FROM at_cut a JOIN auc u ON a.model_name = u.model_name
