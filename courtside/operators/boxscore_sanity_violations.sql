-- Player lines whose numbers contradict each other.
-- DuckDB SQL over the league tables registered as views under their names.
SELECT game_id, player_id, 'made_over_attempted' AS rule FROM game_stats
  WHERE two_m > two_a OR trey_m > trey_a OR ft_m > ft_a
UNION ALL
SELECT game_id, player_id, 'points_mismatch' FROM game_stats
  WHERE points <> 2 * two_m + 3 * trey_m + ft_m
UNION ALL
SELECT game_id, player_id, 'negative' FROM game_stats
  WHERE least(points, turnover, ast, blk, reb_d, reb_o, pfoul, stl, trey_m, trey_a, two_m, two_a,
              ft_m, ft_a, seconds) < 0
UNION ALL
SELECT game_id, player_id, 'idle_with_stats' FROM game_stats
  WHERE seconds = 0 AND (starter = 1 OR points <> 0 OR turnover <> 0 OR ast <> 0 OR blk <> 0
        OR reb_d <> 0 OR reb_o <> 0 OR pfoul <> 0 OR stl <> 0 OR trey_m <> 0 OR trey_a <> 0
        OR two_m <> 0 OR two_a <> 0 OR ft_m <> 0 OR ft_a <> 0)
