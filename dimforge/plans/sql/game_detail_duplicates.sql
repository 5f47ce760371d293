-- Box-score keys appearing more than once.
SELECT game_id, team_id, player_id, count(*) AS row_count
FROM game_details GROUP BY ALL HAVING count(*) > 1
