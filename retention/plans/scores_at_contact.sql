WITH contacts AS (
  SELECT customer_id, contacted_at, any_value(channel) AS channel FROM contact_log GROUP BY ALL
), models AS (
  SELECT DISTINCT model_name FROM score_log
), scores AS (
  SELECT customer_id, model_name, scored_at, max(probability[2]) AS score
  FROM score_log WHERE probability IS NOT NULL GROUP BY ALL
)
SELECT c.customer_id, c.contacted_at, m.model_name, c.channel, s.scored_at, s.score
FROM contacts c CROSS JOIN models m
ASOF LEFT JOIN scores s
  ON s.customer_id = c.customer_id AND s.model_name = m.model_name AND c.contacted_at >= s.scored_at
