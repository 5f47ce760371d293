-- The new_checkout gate: 10% held out, 30% of the others pass.
WITH u AS (SELECT DISTINCT user_id FROM experiment_events WHERE user_id IS NOT NULL),
b AS (SELECT user_id, (CAST(('0x' || substr(md5('new_checkout.holdout' || ':' || user_id), 1, 8)) AS BIGINT) % 10000) AS h, (CAST(('0x' || substr(md5('new_checkout.pass' || ':' || user_id), 1, 8)) AS BIGINT) % 10000) AS p FROM u)
SELECT user_id, h < 1000 AS in_holdout, (h >= 1000 AND p < 3000) AS passes FROM b
