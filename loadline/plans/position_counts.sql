-- Injuries per listed position, classed against the maximum and the median count.
WITH g AS (
    SELECT coalesce(p.position, 'UNK') AS position
    FROM injuries i LEFT JOIN players p ON p.player_id = i.player_id
), c AS (
    SELECT position,
           CAST(list_position(['GK','CB','RB','LB','CM','AM','RW','LW','ST'], position) AS INTEGER) AS ordinal,
           count(*) AS n
    FROM g WHERE position IN ('GK','CB','RB','LB','CM','AM','RW','LW','ST') GROUP BY position
)
SELECT position, ordinal, n,
       CASE WHEN n = max(n) OVER () THEN 'max'
            WHEN n > median(n) OVER () THEN 'above_median'
            ELSE 'other' END AS class
FROM c
