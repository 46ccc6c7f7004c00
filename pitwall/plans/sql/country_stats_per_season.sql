SELECT year, iso3, round_even(sum(points) * 10, 0) / 10 AS points,
       CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins, CAST(count(DISTINCT driverId) AS BIGINT) AS drivers,
       CAST(count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS BIGINT) AS podiums
FROM country_results GROUP BY year, iso3
