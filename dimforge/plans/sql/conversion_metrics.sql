-- Daily funnel over de-duplicated experiment events.
WITH e AS (SELECT DISTINCT user_id, event_name, value, CAST(metadata AS VARCHAR) AS metadata, event_time FROM experiment_events),
n AS (SELECT user_id, lower(trim(event_name)) AS name, CAST(event_time AS DATE) AS event_date FROM e)
SELECT event_date, count(DISTINCT user_id) AS visitors,
       count(*) FILTER (WHERE name = 'visited_signup') AS signup_visits,
       count(*) FILTER (WHERE name = 'signed_up') AS signups,
       count(*) FILTER (WHERE name = 'purchase') AS purchases,
       CASE WHEN count(*) FILTER (WHERE name = 'visited_signup') > 0
            THEN count(*) FILTER (WHERE name = 'signed_up') / count(*) FILTER (WHERE name = 'visited_signup') END AS signup_rate,
       CASE WHEN count(*) FILTER (WHERE name = 'signed_up') > 0
            THEN count(*) FILTER (WHERE name = 'purchase') / count(*) FILTER (WHERE name = 'signed_up') END AS purchases_per_signup
FROM n GROUP BY event_date
