WITH labelled AS (
    SELECT coalesce(f.driver, CAST(f.driverId AS VARCHAR)) AS driver, t.rank
    FROM final_ds f JOIN top_driver_ids t ON f.driverId = t.driverId
)
SELECT CAST(row_number() OVER (ORDER BY min(rank)) AS INTEGER) AS position, driver
FROM labelled GROUP BY driver
