-- Hits and visits at (channel, browser, os), os, browser and total.
WITH r AS (
    SELECT CASE
        WHEN lower(referrer) LIKE '%quillhaven%' THEN 'Onsite'
        WHEN regexp_extract(lower(referrer), '^[a-z][a-z0-9+.\-]*://([^/:?#]*)', 1) = 't.co' OR lower(referrer) LIKE '%twitter%' THEN 'Twitter'
        WHEN lower(referrer) LIKE '%linkedin%' THEN 'LinkedIn'
        WHEN lower(referrer) LIKE '%instagram%' THEN 'Instagram'
        WHEN referrer IS NULL THEN 'Direct'
        ELSE 'Other' END AS referrer_channel,
           coalesce(d.browser_type, 'N/A') AS browser_type, coalesce(d.os_type, 'N/A') AS os_type, e.url
    FROM web_events e JOIN devices d ON e.device_id = d.device_id
),
g AS (
    SELECT CASE WHEN grouping(referrer_channel) = 1 THEN 'Overall' ELSE referrer_channel END AS referrer_channel,
           CASE WHEN grouping(browser_type) = 1 THEN 'Overall' ELSE browser_type END AS browser_type,
           CASE WHEN grouping(os_type) = 1 THEN 'Overall' ELSE os_type END AS os_type,
           count(*) AS number_of_site_hits,
           count(*) FILTER (WHERE url = '/signup') AS number_of_signup_visits,
           count(*) FILTER (WHERE url = '/contact') AS number_of_contact_visits,
           count(*) FILTER (WHERE url = '/login') AS number_of_login_visits
    FROM r
    GROUP BY GROUPING SETS ((referrer_channel, browser_type, os_type), (os_type), (browser_type), ())
)
SELECT *, number_of_signup_visits / number_of_site_hits AS conversion_rate FROM g
