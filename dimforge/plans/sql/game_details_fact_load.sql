-- Deduplicated box-score fact joined to its game.
WITH kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY game_id, team_id, player_id
            ORDER BY pts DESC NULLS LAST, player_name DESC NULLS LAST) AS rn
        FROM game_details) WHERE rn = 1
),
g AS (SELECT DISTINCT game_id, game_date_est, season, home_team_id FROM games)
SELECT g.game_date_est AS dim_game_date, g.season AS dim_season, k.game_id AS dim_game_id,
       k.team_id AS dim_team_id, k.player_id AS dim_player_id, k.player_name AS dim_player_name,
       k.start_position AS dim_start_position, k.team_id = g.home_team_id AS dim_is_playing_at_home,
       coalesce(contains(k.comment, 'DNP'), false) AS dim_did_not_play,
       coalesce(contains(k.comment, 'DND'), false) AS dim_did_not_dress,
       coalesce(contains(k.comment, 'NWT'), false) AS dim_not_with_team,
       CASE WHEN regexp_matches(trim(k.min), '^\d+:\d{1,2}$')
                THEN CAST(split_part(trim(k.min), ':', 1) AS DOUBLE) + CAST(split_part(trim(k.min), ':', 2) AS DOUBLE) / 60
            WHEN regexp_matches(trim(k.min), '^\d+$') THEN CAST(trim(k.min) AS DOUBLE) END AS m_minutes,
       k.fgm AS m_fgm, k.fga AS m_fga, k.fg3m AS m_fg3m, k.fg3a AS m_fg3a, k.ftm AS m_ftm, k.fta AS m_fta,
       k.oreb AS m_oreb, k.dreb AS m_dreb, k.reb AS m_reb, k.ast AS m_ast, k.stl AS m_stl, k.blk AS m_blk,
       k."TO" AS m_turnovers, k.pf AS m_pf, k.pts AS m_pts, k.plus_minus AS m_plus_minus
FROM kept k JOIN g ON k.game_id = g.game_id
