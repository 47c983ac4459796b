-- Counts and shares of injuries by last-match venue and by competition.
WITH c AS (
    SELECT 'venue' AS dimension, last_match_venue AS value, count(*) AS n
    FROM injuries WHERE last_match_venue IS NOT NULL GROUP BY last_match_venue
    UNION ALL
    SELECT 'competition', competition, count(*) FROM injuries WHERE competition IS NOT NULL
    GROUP BY competition
)
SELECT dimension, value, n, n / sum(n) OVER (PARTITION BY dimension) AS share FROM c
