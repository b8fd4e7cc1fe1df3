-- stream_outcome_weekly: the expected result stated in DuckDB SQL over the retention tables.
WITH rows AS (
  SELECT DISTINCT customer_id, churned, observed_at, source,
         CAST(floor(epoch_us(observed_at) / 86400000000.0) AS BIGINT) AS day
  FROM churn_outcomes
)
SELECT make_timestamptz(CAST((day - ((day - 4) % 7 + 7) % 7) AS BIGINT) * 86400000000) AS week_start,
       count(*) AS observations, count(*) FILTER (WHERE churned = 1) AS churned,
       count(*) FILTER (WHERE churned = 0) AS stayed, count(*) FILTER (WHERE churned IS NULL) AS unknown
FROM rows GROUP BY 1
