-- Share of each day's hits on the main hosts.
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
)
SELECT d AS date, count(*) AS hits,
       count(*) FILTER (WHERE lower(host) IN ('www.quillhaven.io', 'learn.quillhaven.io')) AS expected_hits,
       count(*) FILTER (WHERE lower(host) IN ('www.quillhaven.io', 'learn.quillhaven.io')) / count(*) AS share,
       count(*) FILTER (WHERE lower(host) IN ('www.quillhaven.io', 'learn.quillhaven.io')) / count(*) >= 0.8 AS passed
FROM jan GROUP BY d
