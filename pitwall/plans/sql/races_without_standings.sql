SELECT s.raceId, s.year, s.round,
       NOT EXISTS (SELECT 1 FROM driver_standings d WHERE d.raceId = s.raceId) AS no_driver_rows,
       NOT EXISTS (SELECT 1 FROM constructor_standings c WHERE c.raceId = s.raceId) AS no_constructor_rows
FROM sel_races s
WHERE NOT EXISTS (SELECT 1 FROM driver_standings d WHERE d.raceId = s.raceId)
   OR NOT EXISTS (SELECT 1 FROM constructor_standings c WHERE c.raceId = s.raceId)
