-- Hits per distinct referrer with its channel.
SELECT referrer, CASE
        WHEN lower(referrer) LIKE '%quillhaven%' THEN 'Onsite'
        WHEN regexp_extract(lower(referrer), '^[a-z][a-z0-9+.\-]*://([^/:?#]*)', 1) = 't.co' OR lower(referrer) LIKE '%twitter%' THEN 'Twitter'
        WHEN lower(referrer) LIKE '%linkedin%' THEN 'LinkedIn'
        WHEN lower(referrer) LIKE '%instagram%' THEN 'Instagram'
        WHEN referrer IS NULL THEN 'Direct'
        ELSE 'Other' END AS channel, count(*) AS hits
FROM web_events GROUP BY referrer
