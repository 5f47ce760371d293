-- Smallest gap between consecutive distinct hit times per user-day.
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
t AS (SELECT DISTINCT user_id, d, ts FROM jan WHERE user_id IS NOT NULL),
g AS (SELECT user_id, d, ts - lag(ts) OVER (PARTITION BY user_id, d ORDER BY ts) AS gap FROM t),
m AS (SELECT user_id, d, min(gap) AS mg FROM g GROUP BY ALL HAVING min(gap) IS NOT NULL),
c AS (SELECT user_id, d, count(*) AS n FROM jan WHERE user_id IS NOT NULL GROUP BY ALL)
SELECT m.user_id, m.d AS event_date, c.n AS event_count,
       CAST(floor(epoch_us(m.mg) / 1000) AS BIGINT) AS min_gap_ms,
       floor(epoch_us(m.mg) / 1000) < 500 AS is_bot
FROM m JOIN c USING (user_id, d)
