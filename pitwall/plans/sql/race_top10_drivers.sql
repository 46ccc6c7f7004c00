SELECT raceId, CAST(rn AS INTEGER) AS rank, driverId, driver, points, wins
FROM (SELECT *, row_number() OVER (PARTITION BY raceId
                                   ORDER BY points DESC, driverId, wins DESC, driverStandingsId) AS rn
      FROM e_driver_standings)
WHERE rn <= 10
