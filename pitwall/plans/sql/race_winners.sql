SELECT DISTINCT raceId, year, round, race, resultId, driverId, driver, constructorId, constructor, points
FROM e_results WHERE position = 1
