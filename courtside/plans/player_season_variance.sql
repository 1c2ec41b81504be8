-- Population variance per player name and season.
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
  CAST(sign((count(*) * sum(CAST(seconds AS BIGINT) * CAST(seconds AS BIGINT)) - sum(CAST(seconds AS BIGINT)) * sum(CAST(seconds AS BIGINT)))) * ((2 * abs((count(*) * sum(CAST(seconds AS BIGINT) * CAST(seconds AS BIGINT)) - sum(CAST(seconds AS BIGINT)) * sum(CAST(seconds AS BIGINT)))) * 100 + (count(*) * count(*) * 60)) // (2 * nullif(count(*) * count(*) * 60, 0))) AS DOUBLE) / 100 AS mins,
  CAST(sign((count(*) * sum(CAST(points AS BIGINT) * CAST(points AS BIGINT)) - sum(CAST(points AS BIGINT)) * sum(CAST(points AS BIGINT)))) * ((2 * abs((count(*) * sum(CAST(points AS BIGINT) * CAST(points AS BIGINT)) - sum(CAST(points AS BIGINT)) * sum(CAST(points AS BIGINT)))) * 100 + (count(*) * count(*))) // (2 * nullif(count(*) * count(*), 0))) AS DOUBLE) / 100 AS points,
  CAST(sign((count(*) * sum(CAST(reb_o + reb_d AS BIGINT) * CAST(reb_o + reb_d AS BIGINT)) - sum(CAST(reb_o + reb_d AS BIGINT)) * sum(CAST(reb_o + reb_d AS BIGINT)))) * ((2 * abs((count(*) * sum(CAST(reb_o + reb_d AS BIGINT) * CAST(reb_o + reb_d AS BIGINT)) - sum(CAST(reb_o + reb_d AS BIGINT)) * sum(CAST(reb_o + reb_d AS BIGINT)))) * 100 + (count(*) * count(*))) // (2 * nullif(count(*) * count(*), 0))) AS DOUBLE) / 100 AS rebounds,
  CAST(sign((count(*) * sum(CAST(ast AS BIGINT) * CAST(ast AS BIGINT)) - sum(CAST(ast AS BIGINT)) * sum(CAST(ast AS BIGINT)))) * ((2 * abs((count(*) * sum(CAST(ast AS BIGINT) * CAST(ast AS BIGINT)) - sum(CAST(ast AS BIGINT)) * sum(CAST(ast AS BIGINT)))) * 100 + (count(*) * count(*))) // (2 * nullif(count(*) * count(*), 0))) AS DOUBLE) / 100 AS assists,
  CAST(sign((count(*) * sum(CAST(stl AS BIGINT) * CAST(stl AS BIGINT)) - sum(CAST(stl AS BIGINT)) * sum(CAST(stl AS BIGINT)))) * ((2 * abs((count(*) * sum(CAST(stl AS BIGINT) * CAST(stl AS BIGINT)) - sum(CAST(stl AS BIGINT)) * sum(CAST(stl AS BIGINT)))) * 100 + (count(*) * count(*))) // (2 * nullif(count(*) * count(*), 0))) AS DOUBLE) / 100 AS steals,
  CAST(sign((count(*) * sum(CAST(blk AS BIGINT) * CAST(blk AS BIGINT)) - sum(CAST(blk AS BIGINT)) * sum(CAST(blk AS BIGINT)))) * ((2 * abs((count(*) * sum(CAST(blk AS BIGINT) * CAST(blk AS BIGINT)) - sum(CAST(blk AS BIGINT)) * sum(CAST(blk AS BIGINT)))) * 100 + (count(*) * count(*))) // (2 * nullif(count(*) * count(*), 0))) AS DOUBLE) / 100 AS blocks,
  CAST(sign((count(*) * sum(CAST(pfoul AS BIGINT) * CAST(pfoul AS BIGINT)) - sum(CAST(pfoul AS BIGINT)) * sum(CAST(pfoul AS BIGINT)))) * ((2 * abs((count(*) * sum(CAST(pfoul AS BIGINT) * CAST(pfoul AS BIGINT)) - sum(CAST(pfoul AS BIGINT)) * sum(CAST(pfoul AS BIGINT)))) * 100 + (count(*) * count(*))) // (2 * nullif(count(*) * count(*), 0))) AS DOUBLE) / 100 AS personal_fouls,
  CAST(sign((count(*) * sum(CAST(turnover AS BIGINT) * CAST(turnover AS BIGINT)) - sum(CAST(turnover AS BIGINT)) * sum(CAST(turnover AS BIGINT)))) * ((2 * abs((count(*) * sum(CAST(turnover AS BIGINT) * CAST(turnover AS BIGINT)) - sum(CAST(turnover AS BIGINT)) * sum(CAST(turnover AS BIGINT)))) * 100 + (count(*) * count(*))) // (2 * nullif(count(*) * count(*), 0))) AS DOUBLE) / 100 AS turnovers,
  CAST(sign((count(*) * sum(CAST(reb_o AS BIGINT) * CAST(reb_o AS BIGINT)) - sum(CAST(reb_o AS BIGINT)) * sum(CAST(reb_o AS BIGINT)))) * ((2 * abs((count(*) * sum(CAST(reb_o AS BIGINT) * CAST(reb_o AS BIGINT)) - sum(CAST(reb_o AS BIGINT)) * sum(CAST(reb_o AS BIGINT)))) * 100 + (count(*) * count(*))) // (2 * nullif(count(*) * count(*), 0))) AS DOUBLE) / 100 AS offensive_rebounds,
  CAST(sign((count(*) * sum(CAST(reb_d AS BIGINT) * CAST(reb_d AS BIGINT)) - sum(CAST(reb_d AS BIGINT)) * sum(CAST(reb_d AS BIGINT)))) * ((2 * abs((count(*) * sum(CAST(reb_d AS BIGINT) * CAST(reb_d AS BIGINT)) - sum(CAST(reb_d AS BIGINT)) * sum(CAST(reb_d AS BIGINT)))) * 100 + (count(*) * count(*))) // (2 * nullif(count(*) * count(*), 0))) AS DOUBLE) / 100 AS defensive_rebounds,
  CAST(sign((count(*) * sum(CAST(two_m AS BIGINT) * CAST(two_m AS BIGINT)) - sum(CAST(two_m AS BIGINT)) * sum(CAST(two_m AS BIGINT)))) * ((2 * abs((count(*) * sum(CAST(two_m AS BIGINT) * CAST(two_m AS BIGINT)) - sum(CAST(two_m AS BIGINT)) * sum(CAST(two_m AS BIGINT)))) * 100 + (count(*) * count(*))) // (2 * nullif(count(*) * count(*), 0))) AS DOUBLE) / 100 AS "2points_made",
  CAST(sign((count(*) * sum(CAST(two_a AS BIGINT) * CAST(two_a AS BIGINT)) - sum(CAST(two_a AS BIGINT)) * sum(CAST(two_a AS BIGINT)))) * ((2 * abs((count(*) * sum(CAST(two_a AS BIGINT) * CAST(two_a AS BIGINT)) - sum(CAST(two_a AS BIGINT)) * sum(CAST(two_a AS BIGINT)))) * 100 + (count(*) * count(*))) // (2 * nullif(count(*) * count(*), 0))) AS DOUBLE) / 100 AS "2points_attempted",
  CAST(sign((count(*) * sum(CAST(trey_m AS BIGINT) * CAST(trey_m AS BIGINT)) - sum(CAST(trey_m AS BIGINT)) * sum(CAST(trey_m AS BIGINT)))) * ((2 * abs((count(*) * sum(CAST(trey_m AS BIGINT) * CAST(trey_m AS BIGINT)) - sum(CAST(trey_m AS BIGINT)) * sum(CAST(trey_m AS BIGINT)))) * 100 + (count(*) * count(*))) // (2 * nullif(count(*) * count(*), 0))) AS DOUBLE) / 100 AS "3points_made",
  CAST(sign((count(*) * sum(CAST(trey_a AS BIGINT) * CAST(trey_a AS BIGINT)) - sum(CAST(trey_a AS BIGINT)) * sum(CAST(trey_a AS BIGINT)))) * ((2 * abs((count(*) * sum(CAST(trey_a AS BIGINT) * CAST(trey_a AS BIGINT)) - sum(CAST(trey_a AS BIGINT)) * sum(CAST(trey_a AS BIGINT)))) * 100 + (count(*) * count(*))) // (2 * nullif(count(*) * count(*), 0))) AS DOUBLE) / 100 AS "3points_attempted",
  CAST(sign((count(*) * sum(CAST(ft_m AS BIGINT) * CAST(ft_m AS BIGINT)) - sum(CAST(ft_m AS BIGINT)) * sum(CAST(ft_m AS BIGINT)))) * ((2 * abs((count(*) * sum(CAST(ft_m AS BIGINT) * CAST(ft_m AS BIGINT)) - sum(CAST(ft_m AS BIGINT)) * sum(CAST(ft_m AS BIGINT)))) * 100 + (count(*) * count(*))) // (2 * nullif(count(*) * count(*), 0))) AS DOUBLE) / 100 AS free_throw_made,
  CAST(sign((count(*) * sum(CAST(ft_a AS BIGINT) * CAST(ft_a AS BIGINT)) - sum(CAST(ft_a AS BIGINT)) * sum(CAST(ft_a AS BIGINT)))) * ((2 * abs((count(*) * sum(CAST(ft_a AS BIGINT) * CAST(ft_a AS BIGINT)) - sum(CAST(ft_a AS BIGINT)) * sum(CAST(ft_a AS BIGINT)))) * 100 + (count(*) * count(*))) // (2 * nullif(count(*) * count(*), 0))) AS DOUBLE) / 100 AS free_throw_attempted,
  CAST(sign((count(*) * sum(CAST(oncourt_plus_minus AS BIGINT) * CAST(oncourt_plus_minus AS BIGINT)) - sum(CAST(oncourt_plus_minus AS BIGINT)) * sum(CAST(oncourt_plus_minus AS BIGINT)))) * ((2 * abs((count(*) * sum(CAST(oncourt_plus_minus AS BIGINT) * CAST(oncourt_plus_minus AS BIGINT)) - sum(CAST(oncourt_plus_minus AS BIGINT)) * sum(CAST(oncourt_plus_minus AS BIGINT)))) * 100 + (count(*) * count(*))) // (2 * nullif(count(*) * count(*), 0))) AS DOUBLE) / 100 AS oncourt_plus_minus
FROM f
GROUP BY name, season
