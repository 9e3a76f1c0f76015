-- Events and value sums per event type over 5 s windows starting every second.
WITH e AS (SELECT event_type, CAST(ts AS TIMESTAMP) AS ts, value FROM events
           WHERE ts IS NOT NULL AND event_type IS NOT NULL),
x AS (SELECT event_type, date_trunc('second', ts) - to_seconds(k) AS window_start, value
      FROM e, range(5) r(k))
SELECT event_type, window_start, window_start + INTERVAL 5 SECOND AS window_end,
       CAST(count(*) AS BIGINT) AS events, sum(value) AS value_sum
FROM x GROUP BY event_type, window_start
