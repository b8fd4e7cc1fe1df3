WITH outcomes AS (
  SELECT DISTINCT customer_id, observed_at, churned FROM churn_outcomes WHERE churned IS NOT NULL
), scores AS (
  SELECT model_name, customer_id, scored_at, max(probability[2]) AS score
  FROM score_log WHERE probability[2] IS NOT NULL GROUP BY ALL
), pairs AS (
  SELECT s.model_name, o.observed_at, o.churned, arg_max(s.score, s.scored_at) > 0.15 AS warned
  FROM outcomes o JOIN scores s ON s.customer_id = o.customer_id AND s.scored_at <= o.observed_at
  GROUP BY s.model_name, o.customer_id, o.observed_at, o.churned
)
SELECT model_name, date_trunc('week', observed_at) AS week_start, count(*) AS outcomes,
       count(*) FILTER (warned AND churned = 1) AS tp, count(*) FILTER (warned AND churned = 0) AS fp,
       count(*) FILTER (NOT warned AND churned = 1) AS fn, count(*) FILTER (NOT warned AND churned = 0) AS tn
FROM pairs GROUP BY ALL
