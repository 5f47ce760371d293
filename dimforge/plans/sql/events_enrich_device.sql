-- Logged-in hits on known devices with device attributes.
SELECT e.user_id, e.device_id, upper(d.browser_type) AS browser_type, d.os_type, d.device_type,
       coalesce(e.referrer, 'unknown') AS referrer, e.host, e.url, e.event_time
FROM web_events e JOIN devices d ON e.device_id = d.device_id
WHERE e.user_id IS NOT NULL AND e.device_id IS NOT NULL
