-- Per player: fact rows, rows flagged not with team, and their share.
WITH kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY game_id, team_id, player_id
            ORDER BY pts DESC NULLS LAST, player_name DESC NULLS LAST) AS rn
        FROM game_details) WHERE rn = 1
),
g AS (SELECT DISTINCT game_id FROM games),
f AS (SELECT k.player_id, coalesce(contains(k.comment, 'NWT'), false) AS nwt FROM kept k JOIN g USING (game_id))
SELECT player_id AS dim_player_id, count(*) AS num_games, count(*) FILTER (WHERE nwt) AS bad_games,
       count(*) FILTER (WHERE nwt) / count(*) AS bad_game_pct
FROM f GROUP BY player_id
