-- Both sides' view of every listed game with the result.
-- DuckDB SQL over the league tables registered as views under their names.
WITH pts AS (
  SELECT game_id, team_id, CAST(sum(points) AS BIGINT) AS points FROM game_stats GROUP BY game_id, team_id
), scores AS (
  SELECT g.id AS game_id, g.season, g.game, g.home_team_id, g.away_team_id,
         h.points AS home_points, a.points AS away_points
  FROM game_list g
  LEFT JOIN pts h ON h.game_id = g.id AND h.team_id = g.home_team_id
  LEFT JOIN pts a ON a.game_id = g.id AND a.team_id = g.away_team_id
), views AS (
  SELECT game_id, 1 AS is_home, season, game, home_team_id AS team_id, home_points AS scored, away_points AS conceded FROM scores
  UNION ALL
  SELECT game_id, 0 AS is_home, season, game, away_team_id AS team_id, away_points AS scored, home_points AS conceded FROM scores
), results AS (
  SELECT *, CASE WHEN scored > conceded THEN 'win' WHEN scored < conceded THEN 'loss'
                 WHEN scored = conceded THEN 'tie' END AS result
  FROM views
)
SELECT game_id, is_home, season, game, team_id, scored, conceded, result FROM results
