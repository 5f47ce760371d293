-- Readable January hits per calendar day, at least 10.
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
cal AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2023-01-31', INTERVAL 1 DAY)) AS DATE) AS d),
daily AS (SELECT d, count(*) AS c FROM jan GROUP BY d)
SELECT cal.d AS date, CAST(coalesce(c, 0) AS BIGINT) AS hits, coalesce(c, 0) >= 10 AS passed
FROM cal LEFT JOIN daily USING (d)
