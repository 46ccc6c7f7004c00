SELECT r.resultId, r.raceId, s.year, r.driverId, d.driver, CAST(s.year - d.birth_year AS INTEGER) AS age,
       r.position, r.points
FROM c_results r JOIN sel_races s ON r.raceId = s.raceId JOIN c_drivers d ON r.driverId = d.driverId
WHERE s.year - d.birth_year < 18
