-- Injury counts by season and UTC month of start, twelve zero-filled columns.
SELECT season,
       count(*) FILTER (WHERE m = 1) AS m01, count(*) FILTER (WHERE m = 2) AS m02,
       count(*) FILTER (WHERE m = 3) AS m03, count(*) FILTER (WHERE m = 4) AS m04,
       count(*) FILTER (WHERE m = 5) AS m05, count(*) FILTER (WHERE m = 6) AS m06,
       count(*) FILTER (WHERE m = 7) AS m07, count(*) FILTER (WHERE m = 8) AS m08,
       count(*) FILTER (WHERE m = 9) AS m09, count(*) FILTER (WHERE m = 10) AS m10,
       count(*) FILTER (WHERE m = 11) AS m11, count(*) FILTER (WHERE m = 12) AS m12
FROM (SELECT season, month(timezone('UTC', date_start)) AS m FROM injuries
      WHERE season IS NOT NULL AND date_start IS NOT NULL)
GROUP BY season
