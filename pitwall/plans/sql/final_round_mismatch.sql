WITH by_id AS (
    SELECT year, driverId, raceId, round, points FROM e_driver_standings
    QUALIFY row_number() OVER (PARTITION BY year, driverId ORDER BY raceId DESC, points DESC) = 1
),
by_round AS (
    SELECT year, driverId, raceId, round, points FROM e_driver_standings
    QUALIFY row_number() OVER (PARTITION BY year, driverId
                               ORDER BY round DESC, raceId DESC, points DESC) = 1
)
SELECT a.year, a.driverId, a.raceId AS by_id_race, a.round AS by_id_round, a.points AS by_id_points,
       b.raceId AS by_round_race, b.round AS by_round_round, b.points AS by_round_points
FROM by_id a JOIN by_round b ON a.year = b.year AND a.driverId = b.driverId
WHERE a.raceId <> b.raceId
