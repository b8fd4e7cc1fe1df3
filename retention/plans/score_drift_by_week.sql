-- score_drift_by_week: the expected result stated in DuckDB SQL over the retention tables.
WITH s AS (
  SELECT model_name, probability[2] AS score,
         CAST(floor(epoch_us(scored_at) / 86400000000.0) AS BIGINT) AS day
  FROM score_log
)
SELECT model_name,
       make_timestamptz(CAST((day - ((day - 4) % 7 + 7) % 7) AS BIGINT) * 86400000000) AS week_start,
       count(*) AS writes, count(*) FILTER (WHERE score IS NULL) AS failed,
       avg(score) AS mean_score, min(score) AS min_score, max(score) AS max_score,
       CASE WHEN count(score) > 0 THEN count(*) FILTER (WHERE score > 0.15) / CAST(count(score) AS DOUBLE) END AS share_above_cutoff
FROM s GROUP BY 1, 2
