p AS (SELECT source, CAST(received_at AS DATE) AS day,
             CAST(trunc((epoch_us(received_at) - epoch_us(ts)) / 1000000.0) AS BIGINT) AS lag
      FROM (SELECT DISTINCT ON (punch_id) * FROM punches))
SELECT source, day, count(*) AS punches, count(*) FILTER (WHERE lag > 3600) AS late_over_1h,
       count(*) FILTER (WHERE lag > 86400) AS late_over_1d, max(lag) AS max_lag_s
FROM p GROUP BY 1, 2
