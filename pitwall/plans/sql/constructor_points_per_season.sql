SELECT year, constructorId, max(constructor) AS constructor, sum(points) AS points,
       CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins, CAST(count(DISTINCT driverId) AS BIGINT) AS drivers
FROM e_results GROUP BY year, constructorId
