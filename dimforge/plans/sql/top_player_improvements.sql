-- Ten largest improvement ratios, ties by name.
WITH s AS (SELECT DISTINCT player_name, season, pts FROM player_seasons),
fl AS (SELECT player_name, arg_min(pts, season) AS f, arg_max(pts, season) AS l FROM s GROUP BY player_name),
r AS (SELECT player_name, l / CASE WHEN f IS NULL OR f = 0 THEN 1 ELSE f END AS improvement_ratio FROM fl)
SELECT CAST(row_number() OVER (ORDER BY improvement_ratio DESC, player_name) AS INTEGER) AS rank, player_name, improvement_ratio
FROM r WHERE improvement_ratio IS NOT NULL
ORDER BY rank LIMIT 10
