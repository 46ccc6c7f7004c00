WITH once AS (
    SELECT DISTINCT ON (r.resultId) r.raceId, r.driverId, r.constructorId, r.points, r.position,
           s.year, s.seriesId, s.round
    FROM c_results r JOIN races s ON r.raceId = s.raceId
),
entries AS (
    SELECT 'driver' AS kind, driverId AS id, * EXCLUDE (driverId, constructorId) FROM once
    UNION ALL
    SELECT 'constructor', constructorId, * EXCLUDE (driverId, constructorId) FROM once
),
held AS (SELECT DISTINCT raceId, year, seriesId, round FROM once),
totals AS (
    SELECT h.raceId, e.kind, e.id, sum(e.points) AS points,
           count(*) FILTER (WHERE e.position = 1) AS wins
    FROM held h
    JOIN entries e ON e.year = h.year AND e.seriesId = h.seriesId AND e.round <= h.round
    GROUP BY h.raceId, e.kind, e.id
),
published AS (
    SELECT raceId, 'driver' AS kind, driverId AS id, points FROM c_driver_standings
    UNION ALL
    SELECT raceId, 'constructor', constructorId, points FROM c_constructor_standings
)
SELECT t.raceId, t.kind, t.id, t.points, t.wins,
       rank() OVER (PARTITION BY t.raceId, t.kind ORDER BY t.points DESC, t.wins DESC) AS position,
       (SELECT max(p.points) FROM published p WHERE p.raceId = t.raceId AND p.kind = t.kind AND p.id = t.id)
           AS published_points
FROM totals t
