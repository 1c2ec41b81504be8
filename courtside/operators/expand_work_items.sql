-- Site game ids asked for by valid queued game requests.
-- DuckDB SQL over the league tables registered as views under their names.
WITH items AS (
  SELECT DISTINCT ON (item_id) * FROM work_items
), games AS (
  SELECT item_id, parameter[1] AS season,
         CASE WHEN regexp_full_match(parameter[2], '[0-9]+') THEN TRY_CAST(parameter[2] AS INTEGER) END AS s,
         CASE WHEN regexp_full_match(parameter[len(parameter)], '[0-9]+')
              THEN TRY_CAST(parameter[len(parameter)] AS INTEGER) END AS e
  FROM items WHERE dataset = 'game' AND len(parameter) >= 2
)
SELECT g.item_id, g.season, CAST(o AS INTEGER) AS game, CAST(c.first_id + o - 1 AS BIGINT) AS source_id
FROM games g JOIN season_calendar c ON c.season = g.season, range(g.s, g.e + 1) AS r(o)
WHERE g.s >= 1 AND g.s <= g.e AND g.e <= c.n_games
