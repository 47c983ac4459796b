-- Enriched injury table: every injury row with body-part flags, UTC calendar
-- parts, the roster position (UNK when unknown) and age at injury (birth year
-- 1995 when unknown).
SELECT i.injury_id, i.player_id, i.season, i.injury_type, i.date_start, i.date_end,
       i.days_missed, i.matches_missed, i.last_match_venue, i.competition,
       CASE WHEN regexp_matches(lower(i.injury_type), 'muscle|hamstring|adductor|calf|thigh|strain')
            THEN 1 ELSE 0 END AS is_muscular,
       CASE WHEN regexp_matches(lower(i.injury_type), 'acl|ligament|cruciate') THEN 1 ELSE 0 END AS is_acl,
       CASE WHEN regexp_matches(lower(i.injury_type), 'ankle') THEN 1 ELSE 0 END AS is_ankle,
       CAST(month(timezone('UTC', i.date_start)) AS INTEGER) AS month,
       dayname(timezone('UTC', i.date_start)) AS day_of_week,
       coalesce(p.position, 'UNK') AS position,
       CAST(CASE WHEN i.date_start IS NOT NULL
                 THEN year(timezone('UTC', i.date_start)) - coalesce(year(p.dob), 1995) END AS INTEGER)
           AS age_at_injury
FROM injuries i
LEFT JOIN players p ON p.player_id = i.player_id
