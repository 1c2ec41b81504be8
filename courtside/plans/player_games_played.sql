-- Games listed, played and started per player id and season.
-- DuckDB SQL over the league tables registered as views under their names.
SELECT s.player_id, g.season, CAST(count(DISTINCT s.game_id) AS BIGINT) AS listed,
  CAST(count(DISTINCT CASE WHEN seconds > 0 THEN s.game_id END) AS BIGINT) AS played,
  CAST(count(DISTINCT CASE WHEN seconds > 0 AND starter = 1 THEN s.game_id END) AS BIGINT) AS starts
FROM game_stats s JOIN game_list g ON s.game_id = g.id
GROUP BY s.player_id, g.season
