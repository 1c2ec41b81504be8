-- The ten best averages of each season among players with ten games, ties kept.
-- DuckDB SQL over the league tables registered as views under their names.
WITH players AS (
  SELECT s.player_id, g.season, count(*) AS n, sum(points) AS points,
    CAST(count(DISTINCT CASE WHEN seconds > 0 THEN s.game_id END) AS BIGINT) AS games
  FROM game_stats s JOIN game_list g ON s.game_id = g.id
  GROUP BY s.player_id, g.season
  HAVING count(DISTINCT CASE WHEN seconds > 0 THEN s.game_id END) >= 10
), ranked AS (
  SELECT *, (SELECT 1 + count(*) FROM players q WHERE q.season = p.season
             AND q.points * p.n > p.points * q.n) AS rank
  FROM players p
)
SELECT season, CAST(rank AS BIGINT) AS rank, player_id, name, games,
  CAST((200 * points + n) // (2 * n) AS DOUBLE) / 100 AS points_per_game
FROM ranked LEFT JOIN player_list l ON l.id = player_id
WHERE rank <= 10
