WITH rounds AS (
    SELECT year, driverId, round, driver, points, wins
    FROM e_driver_standings
    QUALIFY row_number() OVER (PARTITION BY year, driverId, round
                               ORDER BY points DESC, wins DESC, driverStandingsId) = 1
),
final AS (
    SELECT year, driverId, points, wins FROM rounds
    QUALIFY row_number() OVER (PARTITION BY year, driverId ORDER BY round DESC) = 1
),
chosen AS (
    SELECT year, driverId FROM final
    QUALIFY row_number() OVER (PARTITION BY year ORDER BY points DESC, wins DESC, driverId) <= 10
),
slots AS (SELECT c.year, c.round, e.driverId FROM calendar c JOIN chosen e ON c.year = e.year),
snap AS (
    SELECT s.year, s.round, s.driverId, r.driver, r.points, r.wins
    FROM slots s ASOF JOIN rounds r
      ON s.year = r.year AND s.driverId = r.driverId AND s.round >= r.round
)
SELECT year, round,
       CAST(row_number() OVER (PARTITION BY year, round ORDER BY points DESC, wins DESC, driverId) AS INTEGER)
           AS rank,
       driverId, driver, points, wins
FROM snap
