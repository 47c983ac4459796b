-- Gold training features, written as the plain definition: every anchor is
-- paired with each history row of its player in the 30 days before it, and
-- the features are aggregates over those pairs. Times are compared as epoch
-- microseconds so no calendar or zone arithmetic is involved.
WITH keyed AS (
    SELECT *,
           row_number() OVER (PARTITION BY player_id, match_id
                              ORDER BY ingestion_ts DESC, appearance_id DESC) AS rn
    FROM appearances
    WHERE player_id IS NOT NULL AND match_date IS NOT NULL
),
silver AS (
    SELECT player_id, match_id, match_date, epoch_us(match_date) AS t, minutes_played,
           venue, competition
    FROM keyed
    WHERE rn = 1 AND (minutes_played IS NULL OR minutes_played BETWEEN 0 AND 120)
),
pairs AS (
    SELECT a.player_id, a.match_id, h.t AS ht, a.t - h.t AS back, h.minutes_played AS hm
    FROM silver a
    JOIN silver h
      ON h.player_id = a.player_id
     AND h.t >= a.t - 30 * 86400000000
     AND h.t < a.t
),
gaps AS (
    SELECT player_id, match_id, back, hm,
           floor((ht - lag(ht) OVER (PARTITION BY player_id, match_id ORDER BY ht))
                 / 86400000000) AS g
    FROM pairs
),
agg AS (
    SELECT player_id, match_id,
           coalesce(sum(CASE WHEN back <= 7 * 86400000000 THEN hm END), 0)::DOUBLE AS workload_7d,
           coalesce(sum(CASE WHEN back <= 14 * 86400000000 THEN hm END), 0)::DOUBLE AS workload_14d,
           coalesce(sum(hm), 0)::DOUBLE AS workload_30d,
           CASE WHEN count(*) >= 2 THEN sum(g)::DOUBLE / (count(*) - 1) END AS congestion_index
    FROM gaps
    GROUP BY player_id, match_id
),
labels AS (
    SELECT DISTINCT a.player_id, a.match_id
    FROM silver a
    JOIN injuries i
      ON i.player_id = a.player_id
     AND epoch_us(i.date_start) > a.t
     AND epoch_us(i.date_start) <= a.t + 7 * 86400000000
)
SELECT s.player_id,
       s.match_date AS anchor_ts,
       s.match_id,
       s.venue,
       s.competition,
       s.minutes_played,
       coalesce(g.workload_7d, 0.0) AS workload_7d,
       coalesce(g.workload_14d, 0.0) AS workload_14d,
       coalesce(g.workload_30d, 0.0) AS workload_30d,
       g.congestion_index,
       CASE WHEN g.congestion_index <= 3 THEN 4
            WHEN g.congestion_index <= 4 THEN 3
            WHEN g.congestion_index <= 6 THEN 2
            ELSE 1 END AS congestion_tier,
       CASE WHEN l.player_id IS NOT NULL THEN 1 ELSE 0 END AS injured_next_7d
FROM silver s
LEFT JOIN agg g ON g.player_id = s.player_id AND g.match_id = s.match_id
LEFT JOIN labels l ON l.player_id = s.player_id AND l.match_id = s.match_id
