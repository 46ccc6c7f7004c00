WITH bad(cell, faulty) AS (
    SELECT cell, NOT contains(cell, '\N') AND NOT coalesce(isfinite(TRY_CAST(cell AS DOUBLE)), false)
    FROM (
        SELECT points AS cell FROM results UNION SELECT position FROM results
        UNION SELECT points FROM driver_standings UNION SELECT wins FROM driver_standings
        UNION SELECT points FROM constructor_standings UNION SELECT position FROM constructor_standings
    )
    WHERE cell IS NOT NULL
),
cells AS (
    SELECT 'results' AS fact_table, resultId AS row_id, 'bad_points' AS reason, points AS cell FROM results
    UNION SELECT 'results', resultId, 'bad_position', position FROM results
    UNION SELECT 'driver_standings', driverStandingsId, 'bad_points', points FROM driver_standings
    UNION SELECT 'driver_standings', driverStandingsId, 'bad_wins', wins FROM driver_standings
    UNION SELECT 'constructor_standings', constructorStandingsId, 'bad_points', points FROM constructor_standings
    UNION SELECT 'constructor_standings', constructorStandingsId, 'bad_position', position FROM constructor_standings
),
ids AS (
    SELECT 'results' AS fact_table, resultId AS row_id, 'unknown_race' AS reason, raceId AS id FROM results
    UNION SELECT 'results', resultId, 'unknown_driver', driverId FROM results
    UNION SELECT 'results', resultId, 'unknown_constructor', constructorId FROM results
    UNION SELECT 'driver_standings', driverStandingsId, 'unknown_race', raceId FROM driver_standings
    UNION SELECT 'driver_standings', driverStandingsId, 'unknown_driver', driverId FROM driver_standings
    UNION SELECT 'constructor_standings', constructorStandingsId, 'unknown_race', raceId FROM constructor_standings
    UNION SELECT 'constructor_standings', constructorStandingsId, 'unknown_constructor', constructorId
          FROM constructor_standings
)
SELECT c.fact_table, c.row_id, c.reason, c.cell AS value
FROM cells c JOIN bad b ON c.cell = b.cell AND b.faulty
UNION ALL
SELECT fact_table, row_id, reason, CAST(id AS VARCHAR)
FROM ids i
WHERE NOT EXISTS (SELECT 1 FROM races r WHERE i.reason = 'unknown_race' AND r.raceId = i.id)
  AND NOT EXISTS (SELECT 1 FROM drivers d WHERE i.reason = 'unknown_driver' AND d.driverId = i.id)
  AND NOT EXISTS (SELECT 1 FROM constructors c WHERE i.reason = 'unknown_constructor' AND c.constructorId = i.id)
