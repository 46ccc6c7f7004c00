SELECT driver, CAST(count(*) AS BIGINT) AS ids, list(driverId ORDER BY driverId) AS driver_ids
FROM c_drivers WHERE driver IS NOT NULL GROUP BY driver HAVING count(*) > 1
