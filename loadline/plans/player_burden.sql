-- Per player: typed injuries, total days missed and muscular share.
SELECT player_id,
       count(injury_type) AS injuries,
       coalesce(sum(days_missed), 0) AS days_missed,
       avg(CASE WHEN regexp_matches(lower(injury_type), 'muscle|hamstring|adductor|calf|thigh|strain')
                THEN 1 ELSE 0 END) AS muscular_share
FROM injuries
WHERE player_id IS NOT NULL
GROUP BY player_id
