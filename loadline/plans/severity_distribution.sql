-- Counts per right-closed severity band, zero days and out-of-range values.
WITH b(band, ordinal, lo, hi) AS (
    VALUES ('Minor', 1, 0, 7), ('Moderate', 2, 7, 21), ('Significant', 3, 21, 60), ('Severe', 4, 60, 300)
)
SELECT b.band, b.ordinal,
       (SELECT count(*) FROM injuries i WHERE i.days_missed > b.lo AND i.days_missed <= b.hi) AS n
FROM b
UNION ALL
SELECT 'Zero', 0, (SELECT count(*) FROM injuries WHERE days_missed = 0)
UNION ALL
SELECT 'Out of range', 5, (SELECT count(*) FROM injuries WHERE days_missed < 0 OR days_missed > 300)
