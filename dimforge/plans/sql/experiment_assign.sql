-- Salted MD5 buckets: entry below allocation, group by cumulative weight.
WITH u AS (SELECT DISTINCT user_id FROM experiment_events WHERE user_id IS NOT NULL),
cfg AS (
    SELECT experiment_name, group_name, group_order, allocation_pct,
           round(10000 * sum(group_weight) OVER (PARTITION BY experiment_name ORDER BY group_order)) AS upper
    FROM (SELECT DISTINCT * FROM experiment_groups)
),
e AS (SELECT DISTINCT experiment_name, allocation_pct FROM cfg),
b AS (
    SELECT u.user_id, e.experiment_name, e.allocation_pct,
           (CAST(('0x' || substr(md5((e.experiment_name || '.entry') || ':' || user_id), 1, 8)) AS BIGINT) % 10000) AS entry_b,
           (CAST(('0x' || substr(md5((e.experiment_name || '.group') || ':' || user_id), 1, 8)) AS BIGINT) % 10000) AS group_b
    FROM u CROSS JOIN e
)
SELECT b.user_id, b.experiment_name,
       CASE WHEN b.entry_b < b.allocation_pct * 100 THEN
           (SELECT c.group_name FROM cfg c WHERE c.experiment_name = b.experiment_name AND b.group_b < c.upper
            ORDER BY c.group_order LIMIT 1) END AS group_name
FROM b
