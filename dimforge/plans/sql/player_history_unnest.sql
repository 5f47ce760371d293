-- The newest snapshot's history equals the season rows.
SELECT DISTINCT player_name, season, gp, pts, reb, ast FROM player_seasons
