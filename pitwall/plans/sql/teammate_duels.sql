WITH entries AS (
    SELECT year, raceId, constructorId, driverId, any_value(driver) AS driver,
           coalesce(min(position), 1000000) AS place
    FROM e_results
    GROUP BY year, raceId, constructorId, driverId
)
SELECT a.year, a.constructorId, a.driverId, any_value(a.driver) AS driver,
       b.driverId AS teammateId, any_value(b.driver) AS teammate,
       count(*) AS races,
       count(*) FILTER (WHERE a.place < b.place) AS ahead,
       count(*) FILTER (WHERE b.place < a.place) AS behind
FROM entries a
JOIN entries b ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId < b.driverId
GROUP BY a.year, a.constructorId, a.driverId, b.driverId
