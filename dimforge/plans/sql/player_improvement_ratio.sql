-- Last played season's points over the first's; 0 or null first counts as 1.
WITH s AS (SELECT DISTINCT player_name, season, pts FROM player_seasons),
fl AS (SELECT player_name, arg_min(pts, season) AS f, arg_max(pts, season) AS l FROM s GROUP BY player_name)
SELECT player_name, f AS first_season_pts, l AS last_season_pts,
       l / CASE WHEN f IS NULL OR f = 0 THEN 1 ELSE f END AS improvement_ratio
FROM fl
