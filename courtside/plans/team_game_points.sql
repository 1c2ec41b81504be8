-- Points and line count per game and team.
-- DuckDB SQL over the league tables registered as views under their names.
SELECT game_id, team_id, CAST(sum(points) AS BIGINT) AS points, CAST(count(*) AS BIGINT) AS lines
FROM game_stats GROUP BY game_id, team_id
