-- Season per-line averages per player name and season.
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
  CAST(sign(sum(CAST(seconds AS BIGINT))) * ((2 * abs(sum(CAST(seconds AS BIGINT))) * 100 + (60 * count(*))) // (2 * nullif(60 * count(*), 0))) AS DOUBLE) / 100 AS mins,
  CAST(sign(sum(CAST(points AS BIGINT))) * ((2 * abs(sum(CAST(points AS BIGINT))) * 100 + (count(*))) // (2 * nullif(count(*), 0))) AS DOUBLE) / 100 AS points,
  CAST(sign(sum(CAST(reb_o + reb_d AS BIGINT))) * ((2 * abs(sum(CAST(reb_o + reb_d AS BIGINT))) * 100 + (count(*))) // (2 * nullif(count(*), 0))) AS DOUBLE) / 100 AS rebounds,
  CAST(sign(sum(CAST(ast AS BIGINT))) * ((2 * abs(sum(CAST(ast AS BIGINT))) * 100 + (count(*))) // (2 * nullif(count(*), 0))) AS DOUBLE) / 100 AS assists,
  CAST(sign(sum(CAST(stl AS BIGINT))) * ((2 * abs(sum(CAST(stl AS BIGINT))) * 100 + (count(*))) // (2 * nullif(count(*), 0))) AS DOUBLE) / 100 AS steals,
  CAST(sign(sum(CAST(blk AS BIGINT))) * ((2 * abs(sum(CAST(blk AS BIGINT))) * 100 + (count(*))) // (2 * nullif(count(*), 0))) AS DOUBLE) / 100 AS blocks,
  CAST(sign(sum(CAST(pfoul AS BIGINT))) * ((2 * abs(sum(CAST(pfoul AS BIGINT))) * 100 + (count(*))) // (2 * nullif(count(*), 0))) AS DOUBLE) / 100 AS personal_fouls,
  CAST(sign(sum(CAST(turnover AS BIGINT))) * ((2 * abs(sum(CAST(turnover AS BIGINT))) * 100 + (count(*))) // (2 * nullif(count(*), 0))) AS DOUBLE) / 100 AS turnovers,
  CAST(sign(sum(two_m + trey_m)) * ((2 * abs(sum(two_m + trey_m)) * 10000 + (sum(two_a + trey_a))) // (2 * nullif(sum(two_a + trey_a), 0))) AS DOUBLE) / 10000 AS field_goal_percentage,
  CAST(sign(sum(trey_m)) * ((2 * abs(sum(trey_m)) * 10000 + (sum(trey_a))) // (2 * nullif(sum(trey_a), 0))) AS DOUBLE) / 10000 AS "3point_percentage",
  CAST(sign(sum(ft_m)) * ((2 * abs(sum(ft_m)) * 10000 + (sum(ft_a))) // (2 * nullif(sum(ft_a), 0))) AS DOUBLE) / 10000 AS free_throw_percentage,
  CAST(sign(sum(CAST(reb_o AS BIGINT))) * ((2 * abs(sum(CAST(reb_o AS BIGINT))) * 100 + (count(*))) // (2 * nullif(count(*), 0))) AS DOUBLE) / 100 AS offensive_rebounds,
  CAST(sign(sum(CAST(reb_d AS BIGINT))) * ((2 * abs(sum(CAST(reb_d AS BIGINT))) * 100 + (count(*))) // (2 * nullif(count(*), 0))) AS DOUBLE) / 100 AS defensive_rebounds,
  CAST(sign(sum(CAST(two_m AS BIGINT))) * ((2 * abs(sum(CAST(two_m AS BIGINT))) * 100 + (count(*))) // (2 * nullif(count(*), 0))) AS DOUBLE) / 100 AS "2points_made",
  CAST(sign(sum(CAST(two_a AS BIGINT))) * ((2 * abs(sum(CAST(two_a AS BIGINT))) * 100 + (count(*))) // (2 * nullif(count(*), 0))) AS DOUBLE) / 100 AS "2points_attempted",
  CAST(sign(sum(CAST(trey_m AS BIGINT))) * ((2 * abs(sum(CAST(trey_m AS BIGINT))) * 100 + (count(*))) // (2 * nullif(count(*), 0))) AS DOUBLE) / 100 AS "3points_made",
  CAST(sign(sum(CAST(trey_a AS BIGINT))) * ((2 * abs(sum(CAST(trey_a AS BIGINT))) * 100 + (count(*))) // (2 * nullif(count(*), 0))) AS DOUBLE) / 100 AS "3points_attempted",
  CAST(sign(sum(CAST(ft_m AS BIGINT))) * ((2 * abs(sum(CAST(ft_m AS BIGINT))) * 100 + (count(*))) // (2 * nullif(count(*), 0))) AS DOUBLE) / 100 AS free_throw_made,
  CAST(sign(sum(CAST(ft_a AS BIGINT))) * ((2 * abs(sum(CAST(ft_a AS BIGINT))) * 100 + (count(*))) // (2 * nullif(count(*), 0))) AS DOUBLE) / 100 AS free_throw_attempted,
  CAST(sign(sum(CAST(oncourt_plus_minus AS BIGINT))) * ((2 * abs(sum(CAST(oncourt_plus_minus AS BIGINT))) * 100 + (count(*))) // (2 * nullif(count(*), 0))) AS DOUBLE) / 100 AS oncourt_plus_minus,
  CAST(sign(sum(2 * two_m + 3 * trey_m)) * ((2 * abs(sum(2 * two_m + 3 * trey_m)) * 10000 + (2 * sum(two_a + trey_a))) // (2 * nullif(2 * sum(two_a + trey_a), 0))) AS DOUBLE) / 10000 AS effective_field_goal_percentage,
  CAST(sign(50 * sum(points)) * ((2 * abs(50 * sum(points)) * 10000 + (sum(100 * (two_a + trey_a) + 44 * ft_a))) // (2 * nullif(sum(100 * (two_a + trey_a) + 44 * ft_a), 0))) AS DOUBLE) / 10000 AS true_shooting_percentage
FROM f
GROUP BY name, season
