-- Distinct non-null seasons, positions (UNK included) and last-match venues.
SELECT DISTINCT 'season' AS dimension, season AS value FROM injuries WHERE season IS NOT NULL
UNION
SELECT DISTINCT 'position', coalesce(p.position, 'UNK')
FROM injuries i LEFT JOIN players p ON p.player_id = i.player_id
UNION
SELECT DISTINCT 'venue', last_match_venue FROM injuries WHERE last_match_venue IS NOT NULL
