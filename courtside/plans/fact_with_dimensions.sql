-- Every player line with its game, player and team attributes.
-- DuckDB SQL over the league tables registered as views under their names.
SELECT s.game_id, s.player_id, g.season, g.game, p.name, s.team_id, t.team,
  CASE WHEN s.team_id = g.home_team_id THEN 1 WHEN s.team_id = g.away_team_id THEN 0 END AS is_home,
  s.points, s.seconds, s.starter, s.number, s.oncourt_plus_minus, s.turnover, s.ast, s.blk, s.reb_d,
  s.reb_o, s.pfoul, s.stl, s.trey_m, s.trey_a, s.two_m, s.two_a, s.ft_m, s.ft_a,
  g.home_team_id, g.away_team_id
FROM game_stats s
LEFT JOIN game_list g ON s.game_id = g.id
LEFT JOIN player_list p ON s.player_id = p.id
LEFT JOIN team_list t ON s.team_id = t.id
