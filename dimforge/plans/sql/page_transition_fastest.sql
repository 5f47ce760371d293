-- Every user's fastest time for each page pair within a day: all pairs of hits, then the minimum.
WITH hits AS (
    SELECT DISTINCT user_id, url, try_cast(regexp_replace(event_time, 'Z$', '') AS TIMESTAMP) AS ts
    FROM web_events
    WHERE user_id IS NOT NULL
      AND regexp_matches(event_time, '^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d{1,6})?|T\d{2}:\d{2}:\d{2}(\.\d{1,3})?Z)$')
),
jan AS (SELECT * FROM hits WHERE ts >= TIMESTAMP '2023-01-01' AND ts < TIMESTAMP '2023-02-01')
SELECT a.url AS from_url, b.url AS to_url, a.user_id, min(epoch_us(b.ts) - epoch_us(a.ts)) AS fastest_us
FROM jan a JOIN jan b ON a.user_id = b.user_id AND CAST(a.ts AS DATE) = CAST(b.ts AS DATE) AND b.ts > a.ts
GROUP BY ALL
