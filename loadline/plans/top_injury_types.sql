-- The eight most frequent injury labels, ties by label in binary order.
WITH c AS (
    SELECT injury_type, count(*) AS n FROM injuries WHERE injury_type IS NOT NULL GROUP BY injury_type
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, injury_type COLLATE "C" ASC) AS INTEGER) AS rank,
       injury_type, n
FROM c
QUALIFY rank <= 8
