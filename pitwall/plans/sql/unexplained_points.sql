WITH cells AS (
    SELECT 'result' AS kind, resultId AS id, raceId, driverId, points FROM results
    UNION
    SELECT 'standing', driverStandingsId, raceId, driverId, points FROM driver_standings
),
calendar AS (
    SELECT raceId, year, seriesId, row_number() OVER (PARTITION BY year, seriesId ORDER BY round, raceId) AS place
    FROM races
),
read_cells AS (
    SELECT c.kind, c.driverId, s.year, s.seriesId, s.raceId, s.place,
           coalesce(isfinite(TRY_CAST(c.points AS DOUBLE)) AND NOT contains(c.points, '\N'), false) AS good,
           CASE WHEN good THEN TRY_CAST(c.points AS DOUBLE) ELSE 0 END AS value
    FROM cells c JOIN calendar s ON s.raceId = c.raceId
),
published AS (
    SELECT year, seriesId, raceId, place, driverId, max(value) AS points
    FROM read_cells WHERE kind = 'standing'
    GROUP BY ALL
),
moves AS (
    SELECT *, points - lag(points, 1, 0) OVER w AS moved, lag(place, 1, -1) OVER w AS since
    FROM published
    WINDOW w AS (PARTITION BY year, seriesId, driverId ORDER BY place)
),
compared AS (
    SELECT m.year, m.seriesId, m.raceId, m.driverId, m.moved,
           coalesce(sum(c.value) FILTER (WHERE c.kind = 'result' AND c.place > m.since), 0) AS scored,
           count(*) FILTER (WHERE NOT c.good AND (
               (c.kind = 'result' AND c.place > m.since)
               OR (c.kind = 'standing' AND c.place IN (m.place, m.since)))) AS bad_cells
    FROM moves m
    JOIN read_cells c ON c.year = m.year AND c.seriesId = m.seriesId AND c.driverId = m.driverId AND c.place <= m.place
    GROUP BY m.year, m.seriesId, m.raceId, m.driverId, m.moved
)
SELECT year, seriesId, raceId, driverId, moved, scored, moved - scored AS difference, bad_cells
FROM compared
WHERE abs(moved - scored) > 0.001
