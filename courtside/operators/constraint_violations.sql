-- Stored rows breaking not-null, text length, primary-key or unique-game rules.
-- DuckDB SQL over the league tables registered as views under their names.
WITH gs AS (
  SELECT concat_ws('|', CAST(game_id AS VARCHAR), CAST(player_id AS VARCHAR)) AS key_text,
         CASE WHEN player_id IS NULL OR game_id IS NULL OR points IS NULL OR oncourt_plus_minus IS NULL
                OR seconds IS NULL OR starter IS NULL OR turnover IS NULL OR ast IS NULL OR blk IS NULL
                OR reb_d IS NULL OR reb_o IS NULL OR pfoul IS NULL OR stl IS NULL OR trey_m IS NULL
                OR trey_a IS NULL OR two_m IS NULL OR two_a IS NULL OR ft_m IS NULL OR ft_a IS NULL
                OR team_id IS NULL OR number IS NULL THEN 1 ELSE 0 END AS is_null,
         CASE WHEN length(number) > 5 THEN 1 ELSE 0 END AS is_long
  FROM game_stats
), gl AS (
  SELECT CAST(id AS VARCHAR) AS key_text,
         CASE WHEN id IS NULL OR season IS NULL OR game IS NULL OR home_team_id IS NULL
                OR away_team_id IS NULL THEN 1 ELSE 0 END AS is_null,
         CASE WHEN length(season) > 10 THEN 1 ELSE 0 END AS is_long
  FROM game_list
), pl AS (
  SELECT CAST(id AS VARCHAR) AS key_text,
         CASE WHEN id IS NULL OR name IS NULL THEN 1 ELSE 0 END AS is_null,
         CASE WHEN length(name) > 10 THEN 1 ELSE 0 END AS is_long
  FROM player_list
), tl AS (
  SELECT CAST(id AS VARCHAR) AS key_text,
         CASE WHEN id IS NULL OR team IS NULL THEN 1 ELSE 0 END AS is_null,
         CASE WHEN length(team) > 10 THEN 1 ELSE 0 END AS is_long
  FROM team_list
), flagged AS (
  SELECT 'game_stats' AS table_name, * FROM gs
  UNION ALL SELECT 'game_list', * FROM gl
  UNION ALL SELECT 'player_list', * FROM pl
  UNION ALL SELECT 'team_list', * FROM tl
), per_key AS (
  SELECT table_name, key_text, sum(is_null) AS n_null, sum(is_long) AS n_long, count(*) AS n_rows
  FROM flagged GROUP BY table_name, key_text
)
SELECT table_name, 'null' AS rule, key_text, CAST(n_null AS BIGINT) AS occurrences FROM per_key WHERE n_null > 0
UNION ALL
SELECT table_name, 'too_long', key_text, CAST(n_long AS BIGINT) FROM per_key WHERE n_long > 0
UNION ALL
SELECT table_name, 'duplicate_key', key_text, CAST(n_rows AS BIGINT) FROM per_key WHERE n_rows > 1
UNION ALL
SELECT 'game_list', 'duplicate_unique', concat_ws('|', season, CAST(game AS VARCHAR)), CAST(count(*) AS BIGINT)
FROM game_list GROUP BY season, game HAVING count(*) > 1
