-- The twelve players with most typed injuries, labelled by the last word of their name.
WITH b AS (
    SELECT player_id,
           count(injury_type) AS injuries,
           coalesce(sum(days_missed), 0) AS days_missed,
           avg(CASE WHEN regexp_matches(lower(injury_type), 'muscle|hamstring|adductor|calf|thigh|strain')
                    THEN 1 ELSE 0 END) AS muscular_share
    FROM injuries WHERE player_id IS NOT NULL GROUP BY player_id
), r AS (
    SELECT *, CAST(row_number() OVER (ORDER BY injuries DESC, player_id ASC) AS INTEGER) AS rank FROM b
)
SELECT r.rank, r.player_id,
       CASE WHEN length(trim(p.name)) > 0
            THEN list_last(regexp_split_to_array(regexp_replace(p.name, '^\s+|\s+$', '', 'g'), '\s+')) END AS label,
       r.injuries, r.days_missed, r.muscular_share
FROM r LEFT JOIN players p ON p.player_id = r.player_id
WHERE r.rank <= 12
