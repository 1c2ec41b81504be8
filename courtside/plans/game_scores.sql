-- Home and away score of every listed game.
-- DuckDB SQL over the league tables registered as views under their names.
WITH pts AS (
  SELECT game_id, team_id, CAST(sum(points) AS BIGINT) AS points FROM game_stats GROUP BY game_id, team_id
), scores AS (
  SELECT g.id AS game_id, g.season, g.game, g.home_team_id, g.away_team_id,
         h.points AS home_points, a.points AS away_points
  FROM game_list g
  LEFT JOIN pts h ON h.game_id = g.id AND h.team_id = g.home_team_id
  LEFT JOIN pts a ON a.game_id = g.id AND a.team_id = g.away_team_id
)
SELECT * FROM scores
