WITH x AS (
    SELECT s.year, d.birth_year
    FROM c_results r JOIN sel_races s ON r.raceId = s.raceId LEFT JOIN c_drivers d ON r.driverId = d.driverId
)
SELECT CAST(count(*) AS BIGINT) AS before,
       CAST(count(*) FILTER (WHERE birth_year IS NULL OR year - birth_year >= 18) AS BIGINT) AS after,
       CAST(count(*) FILTER (WHERE birth_year IS NULL) AS BIGINT) AS unknown_age
FROM x
