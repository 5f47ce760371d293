-- Per user, 31 daily hit counts of January 2023 (slot i = day i, 0 when none).
WITH hits AS (
    SELECT * FROM (
        SELECT *, try_cast(regexp_replace(event_time, 'Z$', '') AS TIMESTAMP) AS ts
        FROM web_events
        WHERE regexp_matches(event_time, '^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d{1,6})?|T\d{2}:\d{2}:\d{2}(\.\d{1,3})?Z)$')
    ) WHERE ts IS NOT NULL
),
jan AS (
    SELECT *, CAST(ts AS DATE) AS d FROM hits
    WHERE ts >= TIMESTAMP '2023-01-01' AND ts < TIMESTAMP '2023-02-01'
),
daily AS (SELECT user_id, day(d) AS i, count(*) AS c FROM jan WHERE user_id IS NOT NULL GROUP BY ALL),
users AS (SELECT DISTINCT user_id FROM daily),
grid AS (SELECT u.user_id, s.i FROM users u CROSS JOIN range(1, 32) s(i))
SELECT g.user_id, DATE '2023-01-01' AS month_start, 'site_hits' AS metric_name,
       list(CAST(coalesce(daily.c, 0) AS DOUBLE) ORDER BY g.i) AS metric_array
FROM grid g LEFT JOIN daily ON daily.user_id = g.user_id AND daily.i = g.i
GROUP BY g.user_id
