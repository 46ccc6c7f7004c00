WITH recent AS (
    SELECT year FROM (SELECT DISTINCT year FROM sel_races) ORDER BY year DESC LIMIT 5
),
top10 AS (
    SELECT raceId, CAST(rn AS INTEGER) AS rank, driverId, driver, points, wins
    FROM (SELECT *, row_number() OVER (PARTITION BY raceId
                                       ORDER BY points DESC, driverId, wins DESC, driverStandingsId) AS rn
          FROM e_driver_standings WHERE year IN (SELECT year FROM recent))
    WHERE rn <= 10
)
SELECT s.year, s.round, s.raceId, s.race, t.rank, t.driverId, t.driver, t.points, t.wins
FROM sel_races s LEFT JOIN top10 t ON s.raceId = t.raceId
WHERE s.year IN (SELECT year FROM recent)
