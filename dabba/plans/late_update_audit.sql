-- late_update_audit: reference result in DuckDB SQL over views named after the tables.
WITH u AS (
  SELECT DISTINCT ON (update_id) update_id, event_time, received_at, source FROM order_updates),
d AS (
  SELECT CAST(event_time AS DATE) AS event_day, source,
         epoch_us(received_at) - epoch_us(event_time) AS us
  FROM u),
s AS (SELECT event_day, source, CAST(sign(us) * (abs(us) // 1000000) AS BIGINT) AS delay FROM d)
SELECT event_day, source, count(*) AS events, count(*) FILTER (WHERE delay > 3600) AS late_1h,
       count(*) FILTER (WHERE delay > 86400) AS late_24h, max(delay) AS max_delay_s
FROM s GROUP BY event_day, source
