-- Player lines pointing at a missing game, player or team, or at a team not in the game.
-- DuckDB SQL over the league tables registered as views under their names.
WITH f AS (
  SELECT s.game_id, s.player_id, s.team_id,
         g.id IS NOT NULL AS has_game, g.home_team_id, g.away_team_id,
         EXISTS (SELECT 1 FROM player_list p WHERE p.id = s.player_id) AS has_player,
         EXISTS (SELECT 1 FROM team_list t WHERE t.id = s.team_id) AS has_team
  FROM game_stats s
  LEFT JOIN (SELECT DISTINCT ON (id) * FROM game_list) g ON g.id = s.game_id
)
SELECT game_id, player_id, 'unknown_game' AS reason FROM f WHERE NOT has_game
UNION ALL SELECT game_id, player_id, 'unknown_player' FROM f WHERE NOT has_player
UNION ALL SELECT game_id, player_id, 'unknown_team' FROM f WHERE NOT has_team
UNION ALL SELECT game_id, player_id, 'team_not_in_game' FROM f
  WHERE has_game AND NOT coalesce(team_id = home_team_id OR team_id = away_team_id, false)
