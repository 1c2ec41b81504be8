-- Player game lines with season, game, name, team and minutes.
-- DuckDB SQL over the league tables registered as views under their names.
SELECT s.game_id, s.player_id, g.season, g.game, p.name, s.starter, t.team, s.number,
  CAST(sign(s.seconds) * ((2 * abs(s.seconds) * 100 + (60)) // (2 * nullif(60, 0))) AS DOUBLE) / 100 AS mins, s.points,
  s.reb_d AS defensive_rebounds, s.reb_o AS offensive_rebounds, s.ast AS assists, s.blk AS blocks,
  s.stl AS steals, s.turnover AS turnovers, s.pfoul AS personal_fouls,
  s.trey_m AS "3points_made", s.trey_a AS "3points_attempted", s.two_m AS "2points_made",
  s.two_a AS "2points_attempted", s.ft_m AS free_throw_made, s.ft_a AS free_throw_attempted,
  s.oncourt_plus_minus
FROM game_stats s
JOIN game_list g ON s.game_id = g.id
JOIN player_list p ON s.player_id = p.id
LEFT JOIN (SELECT id, team FROM team_list) t ON s.team_id = t.id
