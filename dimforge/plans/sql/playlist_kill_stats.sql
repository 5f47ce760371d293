-- Per playlist over the join of details to matches.
SELECT m.playlist_id, count(DISTINCT d.match_id) AS num_matches, count(*) AS player_rows,
       CAST(sum(d.player_total_kills) AS BIGINT) AS total_kills, avg(d.player_total_kills) AS avg_kills
FROM match_details d JOIN matches m ON d.match_id = m.match_id
GROUP BY m.playlist_id
