-- arrival_lateness: the expected result stated in DuckDB SQL over the retention tables.
WITH lagged AS (
  SELECT CAST(to_timestamp(floor(epoch_us(ingested_at) / 86400000000.0) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
         CAST(floor((epoch_us(ingested_at) - epoch_us(arrived_at)) / 1000000.0) AS BIGINT) AS lag
  FROM new_customers
)
SELECT day, count(*) AS records, count(*) FILTER (WHERE lag > 3600) AS late_records, max(lag) AS max_lag_seconds
FROM lagged GROUP BY day
