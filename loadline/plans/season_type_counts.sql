-- Injuries per season split into muscular and other, plus the season total.
WITH t AS (
    SELECT season,
           CASE WHEN regexp_matches(lower(injury_type), 'muscle|hamstring|adductor|calf|thigh|strain')
                THEN 'Muscular' ELSE 'Other' END AS type
    FROM injuries WHERE season IS NOT NULL
)
SELECT season, type, count(*) AS n FROM t GROUP BY season, type
UNION ALL
SELECT season, 'Total' AS type, count(*) AS n FROM t GROUP BY season
