-- Headline figures over every injury row.
SELECT count(*) AS injuries,
       count(DISTINCT season) AS seasons,
       count(DISTINCT player_id) AS players,
       sum(CASE WHEN regexp_matches(lower(injury_type), 'muscle|hamstring|adductor|calf|thigh|strain')
                THEN 1 ELSE 0 END) AS muscular,
       avg(CASE WHEN regexp_matches(lower(injury_type), 'muscle|hamstring|adductor|calf|thigh|strain')
                THEN 1 ELSE 0 END) AS muscular_share,
       avg(days_missed) AS mean_days_missed
FROM injuries
