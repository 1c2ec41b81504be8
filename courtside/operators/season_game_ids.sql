-- Every site game id of every calendar season, with its ordinal.
-- DuckDB SQL over the league tables registered as views under their names.
SELECT season, CAST(g AS INTEGER) AS game, CAST(first_id + g - 1 AS BIGINT) AS source_id
FROM season_calendar, range(1, n_games + 1) AS r(g)
