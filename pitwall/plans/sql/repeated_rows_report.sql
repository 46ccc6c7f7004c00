SELECT 'results' AS fact_table, (SELECT CAST(count(*) AS BIGINT) FROM results) AS rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM results)) AS distinct_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT resultId FROM (SELECT DISTINCT * FROM results)
                                              GROUP BY resultId HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'driver_standings', (SELECT count(*) FROM driver_standings),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM driver_standings)),
       (SELECT count(*) FROM (SELECT raceId, driverId FROM (SELECT DISTINCT * FROM driver_standings)
                              GROUP BY raceId, driverId HAVING count(*) > 1))
UNION ALL
SELECT 'constructor_standings', (SELECT count(*) FROM constructor_standings),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM constructor_standings)),
       (SELECT count(*) FROM (SELECT raceId, constructorId FROM (SELECT DISTINCT * FROM constructor_standings)
                              GROUP BY raceId, constructorId HAVING count(*) > 1))
