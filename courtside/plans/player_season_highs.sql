-- Season highs per player name and season.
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
  CAST(sign(max(CAST(seconds AS BIGINT))) * ((2 * abs(max(CAST(seconds AS BIGINT))) * 100 + (60)) // (2 * nullif(60, 0))) AS DOUBLE) / 100 AS mins,
  CAST(max(CAST(points AS BIGINT)) AS DOUBLE) AS points,
  CAST(max(CAST(reb_o + reb_d AS BIGINT)) AS DOUBLE) AS rebounds,
  CAST(max(CAST(ast AS BIGINT)) AS DOUBLE) AS assists,
  CAST(max(CAST(stl AS BIGINT)) AS DOUBLE) AS steals,
  CAST(max(CAST(blk AS BIGINT)) AS DOUBLE) AS blocks,
  CAST(max(CAST(pfoul AS BIGINT)) AS DOUBLE) AS personal_fouls,
  CAST(max(CAST(turnover AS BIGINT)) AS DOUBLE) AS turnovers,
  CAST(sign(sum(two_m + trey_m)) * ((2 * abs(sum(two_m + trey_m)) * 10000 + (sum(two_a + trey_a))) // (2 * nullif(sum(two_a + trey_a), 0))) AS DOUBLE) / 10000 AS field_goal_percentage,
  CAST(sign(sum(trey_m)) * ((2 * abs(sum(trey_m)) * 10000 + (sum(trey_a))) // (2 * nullif(sum(trey_a), 0))) AS DOUBLE) / 10000 AS "3point_percentage",
  CAST(sign(sum(ft_m)) * ((2 * abs(sum(ft_m)) * 10000 + (sum(ft_a))) // (2 * nullif(sum(ft_a), 0))) AS DOUBLE) / 10000 AS free_throw_percentage,
  CAST(max(CAST(reb_o AS BIGINT)) AS DOUBLE) AS offensive_rebounds,
  CAST(max(CAST(reb_d AS BIGINT)) AS DOUBLE) AS defensive_rebounds,
  CAST(max(CAST(two_m AS BIGINT)) AS DOUBLE) AS "2points_made",
  CAST(max(CAST(two_a AS BIGINT)) AS DOUBLE) AS "2points_attempted",
  CAST(max(CAST(trey_m AS BIGINT)) AS DOUBLE) AS "3points_made",
  CAST(max(CAST(trey_a AS BIGINT)) AS DOUBLE) AS "3points_attempted",
  CAST(max(CAST(ft_m AS BIGINT)) AS DOUBLE) AS free_throw_made,
  CAST(max(CAST(ft_a AS BIGINT)) AS DOUBLE) AS free_throw_attempted,
  CAST(max(CAST(oncourt_plus_minus AS BIGINT)) AS DOUBLE) AS oncourt_plus_minus,
  CAST(sign(sum(2 * two_m + 3 * trey_m)) * ((2 * abs(sum(2 * two_m + 3 * trey_m)) * 10000 + (2 * sum(two_a + trey_a))) // (2 * nullif(2 * sum(two_a + trey_a), 0))) AS DOUBLE) / 10000 AS effective_field_goal_percentage,
  CAST(sign(50 * sum(points)) * ((2 * abs(50 * sum(points)) * 10000 + (sum(100 * (two_a + trey_a) + 44 * ft_a))) // (2 * nullif(sum(100 * (two_a + trey_a) + 44 * ft_a), 0))) AS DOUBLE) / 10000 AS true_shooting_percentage
FROM f
GROUP BY name, season
