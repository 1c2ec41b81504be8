-- Season and ordinal of every game document's site id, or unknown.
-- DuckDB SQL over the league tables registered as views under their names.
WITH ids AS (
  SELECT source_id FROM game_pages UNION SELECT source_id FROM boxscores
)
SELECT i.source_id, c.season, CAST(i.source_id - c.first_id + 1 AS INTEGER) AS game,
       c.season IS NOT NULL AS in_calendar
FROM ids i
LEFT JOIN season_calendar c ON i.source_id BETWEEN c.first_id AND c.first_id + c.n_games - 1
