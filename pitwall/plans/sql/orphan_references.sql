SELECT 'results' AS fact_table, 'raceId' AS id_column, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT raceId) AS BIGINT) AS ids
FROM results f WHERE NOT EXISTS (SELECT 1 FROM races d WHERE d.raceId = f.raceId)
UNION ALL
SELECT 'results', 'driverId', count(*), count(DISTINCT driverId)
FROM results f WHERE NOT EXISTS (SELECT 1 FROM drivers d WHERE d.driverId = f.driverId)
UNION ALL
SELECT 'results', 'constructorId', count(*), count(DISTINCT constructorId)
FROM results f WHERE NOT EXISTS (SELECT 1 FROM constructors d WHERE d.constructorId = f.constructorId)
UNION ALL
SELECT 'driver_standings', 'raceId', count(*), count(DISTINCT raceId)
FROM driver_standings f WHERE NOT EXISTS (SELECT 1 FROM races d WHERE d.raceId = f.raceId)
UNION ALL
SELECT 'driver_standings', 'driverId', count(*), count(DISTINCT driverId)
FROM driver_standings f WHERE NOT EXISTS (SELECT 1 FROM drivers d WHERE d.driverId = f.driverId)
UNION ALL
SELECT 'constructor_standings', 'raceId', count(*), count(DISTINCT raceId)
FROM constructor_standings f WHERE NOT EXISTS (SELECT 1 FROM races d WHERE d.raceId = f.raceId)
UNION ALL
SELECT 'constructor_standings', 'constructorId', count(*), count(DISTINCT constructorId)
FROM constructor_standings f WHERE NOT EXISTS (SELECT 1 FROM constructors d WHERE d.constructorId = f.constructorId)
