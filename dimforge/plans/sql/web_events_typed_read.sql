-- Rows with every required field.
SELECT user_id, device_id, referrer, host, url, event_time FROM web_events
WHERE host IS NOT NULL AND url IS NOT NULL AND event_time IS NOT NULL
