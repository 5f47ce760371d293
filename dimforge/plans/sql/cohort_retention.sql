-- Active users and share of the 2023-01-01 cohort on each date.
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
act AS (SELECT DISTINCT user_id, d FROM jan WHERE user_id IS NOT NULL),
firsts AS (SELECT user_id, min(d) AS first_d FROM act GROUP BY user_id),
spine AS (
    SELECT user_id, first_d,
           CAST(unnest(generate_series(CAST(first_d AS TIMESTAMP), TIMESTAMP '2023-01-31', INTERVAL 1 DAY)) AS DATE) AS date
    FROM firsts
),
agg AS (
    SELECT s.user_id, s.first_d, s.date, max(a.d) AS last_d,
           max(a.d) FILTER (WHERE a.d < s.date) AS prev_d,
           bool_or(a.d = s.date) AS active,
           list(a.d ORDER BY a.d) AS dates
    FROM spine s JOIN act a ON a.user_id = s.user_id AND a.d <= s.date
    GROUP BY s.user_id, s.first_d, s.date
),
timeline AS (
    SELECT user_id, first_d AS first_active_date, last_d AS last_active_date,
        CASE WHEN active AND prev_d IS NULL THEN 'New'
             WHEN active AND date - prev_d = 1 THEN 'Retained'
             WHEN active THEN 'Resurrected'
             WHEN date - last_d = 1 THEN 'Churned'
             ELSE 'Stale' END AS daily_active_state,
        CASE WHEN active AND prev_d IS NULL THEN 'New'
             WHEN active AND date - prev_d >= 8 THEN 'Resurrected'
             WHEN active THEN 'Retained'
             WHEN date - last_d <= 7 THEN 'Retained'
             WHEN date - last_d = 8 THEN 'Churned'
             ELSE 'Stale' END AS weekly_active_state,
        dates AS dates_active, date
    FROM agg
)
SELECT date,
       count(*) FILTER (WHERE daily_active_state IN ('New', 'Retained', 'Resurrected')) AS number_active,
       count(*) AS cohort_users,
       count(*) FILTER (WHERE daily_active_state IN ('New', 'Retained', 'Resurrected')) / count(*) AS pct_active
FROM timeline WHERE first_active_date = DATE '2023-01-01' GROUP BY date
