WITH once AS (
    SELECT DISTINCT ON (r.resultId) r.driverId, r.position, r.points, s.year, s.seriesId
    FROM c_results r JOIN races s ON r.raceId = s.raceId
),
systems(system, scale) AS (
    VALUES (1950, [8, 6, 4, 3, 2]), (1961, [9, 6, 4, 3, 2, 1]), (1991, [10, 6, 4, 3, 2, 1]),
           (2003, [10, 8, 6, 5, 4, 3, 2, 1]), (2010, [25, 18, 15, 12, 10, 8, 6, 4, 2, 1])
),
totals AS (
    SELECT year, seriesId, system, driverId,
           sum(CASE WHEN position BETWEEN 1 AND len(scale) THEN scale[position] ELSE 0 END) AS rescored,
           sum(points) AS recorded, count(*) FILTER (WHERE position = 1) AS wins
    FROM once CROSS JOIN systems
    GROUP BY year, seriesId, system, driverId
),
placed AS (
    SELECT *, first_value(driverId) OVER (
               PARTITION BY year, seriesId, system ORDER BY recorded DESC, wins DESC, driverId) AS recorded_id,
           row_number() OVER (
               PARTITION BY year, seriesId, system ORDER BY rescored DESC, wins DESC, driverId) AS place
    FROM totals
)
SELECT t.year, t.seriesId, t.system, t.driverId, d.driver, t.rescored AS points, t.wins, t.recorded_id
FROM placed t LEFT JOIN c_drivers d ON d.driverId = t.driverId
WHERE t.place = 1
