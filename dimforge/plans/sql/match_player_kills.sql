-- Details of matches completed in January 2016.
SELECT d.match_id, d.player_gamertag, d.player_total_kills, d.player_total_deaths,
       m.playlist_id, m.is_team_game, m.completion_date
FROM match_details d JOIN matches m ON d.match_id = m.match_id
WHERE m.completion_date >= TIMESTAMP '2016-01-01' AND m.completion_date < TIMESTAMP '2016-02-01'
