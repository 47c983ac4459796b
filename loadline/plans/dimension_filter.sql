-- Enriched injuries in seasons 2022-23 and 2023-24, positions CB, CM, ST or UNK, venue Away.
SELECT i.injury_id, i.player_id, i.season, coalesce(p.position, 'UNK') AS position,
       i.last_match_venue, i.injury_type, i.days_missed
FROM injuries i LEFT JOIN players p ON p.player_id = i.player_id
WHERE i.season IN ('2022-23', '2023-24')
  AND coalesce(p.position, 'UNK') IN ('CB', 'CM', 'ST', 'UNK')
  AND i.last_match_venue IN ('Away')
