-- Shooting efficiency per player id and season.
-- DuckDB SQL over the league tables registered as views under their names.
SELECT s.player_id, g.season, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT CASE WHEN seconds > 0 THEN s.game_id END) AS BIGINT) AS games,
  CAST(sum(seconds) AS BIGINT) AS seconds, CAST(sum(points) AS BIGINT) AS points,
  CAST(sign(sum(two_m + trey_m)) * ((2 * abs(sum(two_m + trey_m)) * 10000 + (sum(two_a + trey_a))) // (2 * nullif(sum(two_a + trey_a), 0))) AS DOUBLE) / 10000 AS field_goal_percentage,
  CAST(sign(sum(trey_m)) * ((2 * abs(sum(trey_m)) * 10000 + (sum(trey_a))) // (2 * nullif(sum(trey_a), 0))) AS DOUBLE) / 10000 AS "3point_percentage",
  CAST(sign(sum(ft_m)) * ((2 * abs(sum(ft_m)) * 10000 + (sum(ft_a))) // (2 * nullif(sum(ft_a), 0))) AS DOUBLE) / 10000 AS free_throw_percentage,
  CAST(sign(sum(2 * two_m + 3 * trey_m)) * ((2 * abs(sum(2 * two_m + 3 * trey_m)) * 10000 + (2 * sum(two_a + trey_a))) // (2 * nullif(2 * sum(two_a + trey_a), 0))) AS DOUBLE) / 10000 AS effective_field_goal_percentage,
  CAST(sign(50 * sum(points)) * ((2 * abs(50 * sum(points)) * 10000 + (sum(100 * (two_a + trey_a) + 44 * ft_a))) // (2 * nullif(sum(100 * (two_a + trey_a) + 44 * ft_a), 0))) AS DOUBLE) / 10000 AS true_shooting_percentage
FROM game_stats s JOIN game_list g ON s.game_id = g.id
GROUP BY s.player_id, g.season
