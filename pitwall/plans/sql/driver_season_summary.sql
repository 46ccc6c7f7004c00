SELECT year, driverId, max(driver) AS driver, CAST(count(DISTINCT raceId) AS BIGINT) AS races,
       sum(points) AS points, CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins,
       CAST(count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS BIGINT) AS podiums, min(position) AS best_position
FROM e_results GROUP BY year, driverId
