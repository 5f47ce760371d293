-- Player pairs per game, subject id greater than object id, teammates or opponents.
WITH kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY game_id, team_id, player_id
            ORDER BY pts DESC NULLS LAST, player_name DESC NULLS LAST) AS rn
        FROM game_details) WHERE rn = 1
)
SELECT a.player_id AS subject_player_id, b.player_id AS object_player_id,
       CASE WHEN a.team_id = b.team_id THEN 'shares_team' ELSE 'plays_against' END AS edge_type,
       count(*) AS num_games,
       CAST(sum(coalesce(a.pts, 0)) AS BIGINT) AS subject_points,
       CAST(sum(coalesce(b.pts, 0)) AS BIGINT) AS object_points
FROM kept a JOIN kept b ON a.game_id = b.game_id AND a.player_id > b.player_id
GROUP BY ALL
