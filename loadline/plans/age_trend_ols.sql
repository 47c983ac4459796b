-- Least-squares line of days missed on age, at 60 even steps from youngest to oldest.
WITH g AS (
    SELECT CAST(year(timezone('UTC', i.date_start)) - coalesce(year(p.dob), 1995) AS DOUBLE) AS x,
           CAST(i.days_missed AS DOUBLE) AS y
    FROM injuries i LEFT JOIN players p ON p.player_id = i.player_id
    WHERE i.date_start IS NOT NULL AND i.days_missed IS NOT NULL
), f AS (
    SELECT regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
           min(x) AS lo, max(x) AS hi, count(DISTINCT x) AS nx
    FROM g
)
SELECT CAST(s.point_no AS INTEGER) AS point_no,
       f.lo + s.point_no * (f.hi - f.lo) / 59 AS age,
       f.intercept + f.slope * (f.lo + s.point_no * (f.hi - f.lo) / 59) AS fitted_days,
       f.slope, f.intercept
FROM f, range(0, 60) s(point_no)
WHERE f.nx >= 2
