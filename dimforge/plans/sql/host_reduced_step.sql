-- Per host, 31 daily hit counts and distinct logged-in visitors of January 2023.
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
daily AS (
    SELECT host, day(d) AS i, count(*) AS hits, count(DISTINCT user_id) AS visitors
    FROM jan WHERE host IS NOT NULL GROUP BY ALL
),
hosts AS (SELECT DISTINCT host FROM daily),
grid AS (SELECT h.host, s.i FROM hosts h CROSS JOIN range(1, 32) s(i))
SELECT DATE '2023-01-01' AS month_start, g.host,
       list(CAST(coalesce(daily.hits, 0) AS BIGINT) ORDER BY g.i) AS hit_array,
       list(CAST(coalesce(daily.visitors, 0) AS BIGINT) ORDER BY g.i) AS unique_visitors
FROM grid g LEFT JOIN daily ON daily.host = g.host AND daily.i = g.i
GROUP BY g.host
