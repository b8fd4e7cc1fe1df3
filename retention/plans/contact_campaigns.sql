WITH contacts AS (
  SELECT customer_id, contacted_at, lower(regexp_replace(any_value(channel), '^\s+|\s+$', '', 'g')) AS channel
  FROM contact_log GROUP BY ALL
), gaps AS (
  SELECT *, contacted_at - lag(contacted_at) OVER (PARTITION BY customer_id ORDER BY contacted_at) AS gap FROM contacts
), numbered AS (
  SELECT *, sum(CASE WHEN gap IS NULL OR gap > INTERVAL 168 HOURS THEN 1 ELSE 0 END)
              OVER (PARTITION BY customer_id ORDER BY contacted_at)::INTEGER AS campaign
  FROM gaps
), campaigns AS (
  SELECT customer_id, campaign, min(contacted_at) AS started_at, max(contacted_at) AS ended_at, count(*) AS attempts,
         coalesce(list(DISTINCT channel ORDER BY channel) FILTER (channel <> ''), []) AS channels
  FROM numbered GROUP BY ALL
), latest AS (
  SELECT customer_id, max(observed_at) AS observed_at FROM churn_outcomes WHERE churned IS NOT NULL GROUP BY ALL
), labels AS (
  SELECT o.customer_id, o.observed_at, min(o.churned) AS label
  FROM churn_outcomes o JOIN latest USING (customer_id, observed_at)
  WHERE o.churned IS NOT NULL GROUP BY ALL HAVING min(o.churned) = max(o.churned)
)
SELECT c.*, CASE WHEN l.observed_at > c.ended_at THEN l.label END AS churned
FROM campaigns c LEFT JOIN labels l USING (customer_id)
