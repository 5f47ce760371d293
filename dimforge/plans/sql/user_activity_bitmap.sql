-- 32-bit activity bitmap as of 2023-01-31: a date of age a sets bit 31 - a.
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
act AS (SELECT DISTINCT user_id, d FROM jan WHERE user_id IS NOT NULL)
SELECT user_id,
       CAST(sum(CAST(1 AS BIGINT) << (31 - (DATE '2023-01-31' - d))) AS BIGINT) AS datelist_int,
       CAST(count(*) AS INTEGER) AS days_active
FROM act GROUP BY user_id
