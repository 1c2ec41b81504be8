-- Population standard deviation per player name and season.
-- DuckDB SQL over the league tables registered as views under their names.
WITH f AS (
  SELECT p.name, g.season, s.*
  FROM game_stats s
  JOIN game_list g ON s.game_id = g.id
  JOIN player_list p ON s.player_id = p.id
)
SELECT
  name,
  season,
  CAST(count(DISTINCT CASE WHEN seconds > 0 THEN game_id END) AS BIGINT) AS games,
  round(sqrt(CAST((count(*) * sum(CAST(seconds AS BIGINT) * CAST(seconds AS BIGINT)) - sum(CAST(seconds AS BIGINT)) * sum(CAST(seconds AS BIGINT))) AS DOUBLE)) / (count(*) * 60), 2) AS mins,
  round(sqrt(CAST((count(*) * sum(CAST(points AS BIGINT) * CAST(points AS BIGINT)) - sum(CAST(points AS BIGINT)) * sum(CAST(points AS BIGINT))) AS DOUBLE)) / (count(*)), 2) AS points,
  round(sqrt(CAST((count(*) * sum(CAST(reb_o + reb_d AS BIGINT) * CAST(reb_o + reb_d AS BIGINT)) - sum(CAST(reb_o + reb_d AS BIGINT)) * sum(CAST(reb_o + reb_d AS BIGINT))) AS DOUBLE)) / (count(*)), 2) AS rebounds,
  round(sqrt(CAST((count(*) * sum(CAST(ast AS BIGINT) * CAST(ast AS BIGINT)) - sum(CAST(ast AS BIGINT)) * sum(CAST(ast AS BIGINT))) AS DOUBLE)) / (count(*)), 2) AS assists,
  round(sqrt(CAST((count(*) * sum(CAST(stl AS BIGINT) * CAST(stl AS BIGINT)) - sum(CAST(stl AS BIGINT)) * sum(CAST(stl AS BIGINT))) AS DOUBLE)) / (count(*)), 2) AS steals,
  round(sqrt(CAST((count(*) * sum(CAST(blk AS BIGINT) * CAST(blk AS BIGINT)) - sum(CAST(blk AS BIGINT)) * sum(CAST(blk AS BIGINT))) AS DOUBLE)) / (count(*)), 2) AS blocks,
  round(sqrt(CAST((count(*) * sum(CAST(pfoul AS BIGINT) * CAST(pfoul AS BIGINT)) - sum(CAST(pfoul AS BIGINT)) * sum(CAST(pfoul AS BIGINT))) AS DOUBLE)) / (count(*)), 2) AS personal_fouls,
  round(sqrt(CAST((count(*) * sum(CAST(turnover AS BIGINT) * CAST(turnover AS BIGINT)) - sum(CAST(turnover AS BIGINT)) * sum(CAST(turnover AS BIGINT))) AS DOUBLE)) / (count(*)), 2) AS turnovers,
  CAST(sign(sum(two_m + trey_m)) * ((2 * abs(sum(two_m + trey_m)) * 10000 + (sum(two_a + trey_a))) // (2 * nullif(sum(two_a + trey_a), 0))) AS DOUBLE) / 10000 AS field_goal_percentage,
  CAST(sign(sum(trey_m)) * ((2 * abs(sum(trey_m)) * 10000 + (sum(trey_a))) // (2 * nullif(sum(trey_a), 0))) AS DOUBLE) / 10000 AS "3point_percentage",
  CAST(sign(sum(ft_m)) * ((2 * abs(sum(ft_m)) * 10000 + (sum(ft_a))) // (2 * nullif(sum(ft_a), 0))) AS DOUBLE) / 10000 AS free_throw_percentage,
  round(sqrt(CAST((count(*) * sum(CAST(reb_o AS BIGINT) * CAST(reb_o AS BIGINT)) - sum(CAST(reb_o AS BIGINT)) * sum(CAST(reb_o AS BIGINT))) AS DOUBLE)) / (count(*)), 2) AS offensive_rebounds,
  round(sqrt(CAST((count(*) * sum(CAST(reb_d AS BIGINT) * CAST(reb_d AS BIGINT)) - sum(CAST(reb_d AS BIGINT)) * sum(CAST(reb_d AS BIGINT))) AS DOUBLE)) / (count(*)), 2) AS defensive_rebounds,
  round(sqrt(CAST((count(*) * sum(CAST(two_m AS BIGINT) * CAST(two_m AS BIGINT)) - sum(CAST(two_m AS BIGINT)) * sum(CAST(two_m AS BIGINT))) AS DOUBLE)) / (count(*)), 2) AS "2points_made",
  round(sqrt(CAST((count(*) * sum(CAST(two_a AS BIGINT) * CAST(two_a AS BIGINT)) - sum(CAST(two_a AS BIGINT)) * sum(CAST(two_a AS BIGINT))) AS DOUBLE)) / (count(*)), 2) AS "2points_attempted",
  round(sqrt(CAST((count(*) * sum(CAST(trey_m AS BIGINT) * CAST(trey_m AS BIGINT)) - sum(CAST(trey_m AS BIGINT)) * sum(CAST(trey_m AS BIGINT))) AS DOUBLE)) / (count(*)), 2) AS "3points_made",
  round(sqrt(CAST((count(*) * sum(CAST(trey_a AS BIGINT) * CAST(trey_a AS BIGINT)) - sum(CAST(trey_a AS BIGINT)) * sum(CAST(trey_a AS BIGINT))) AS DOUBLE)) / (count(*)), 2) AS "3points_attempted",
  round(sqrt(CAST((count(*) * sum(CAST(ft_m AS BIGINT) * CAST(ft_m AS BIGINT)) - sum(CAST(ft_m AS BIGINT)) * sum(CAST(ft_m AS BIGINT))) AS DOUBLE)) / (count(*)), 2) AS free_throw_made,
  round(sqrt(CAST((count(*) * sum(CAST(ft_a AS BIGINT) * CAST(ft_a AS BIGINT)) - sum(CAST(ft_a AS BIGINT)) * sum(CAST(ft_a AS BIGINT))) AS DOUBLE)) / (count(*)), 2) AS free_throw_attempted,
  round(sqrt(CAST((count(*) * sum(CAST(oncourt_plus_minus AS BIGINT) * CAST(oncourt_plus_minus AS BIGINT)) - sum(CAST(oncourt_plus_minus AS BIGINT)) * sum(CAST(oncourt_plus_minus AS BIGINT))) AS DOUBLE)) / (count(*)), 2) AS oncourt_plus_minus,
  CAST(sign(sum(2 * two_m + 3 * trey_m)) * ((2 * abs(sum(2 * two_m + 3 * trey_m)) * 10000 + (2 * sum(two_a + trey_a))) // (2 * nullif(2 * sum(two_a + trey_a), 0))) AS DOUBLE) / 10000 AS effective_field_goal_percentage,
  CAST(sign(50 * sum(points)) * ((2 * abs(50 * sum(points)) * 10000 + (sum(100 * (two_a + trey_a) + 44 * ft_a))) // (2 * nullif(sum(100 * (two_a + trey_a) + 44 * ft_a), 0))) AS DOUBLE) / 10000 AS true_shooting_percentage
FROM f
GROUP BY name, season
