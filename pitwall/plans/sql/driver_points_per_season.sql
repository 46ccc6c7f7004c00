SELECT t.rank, f.driverId, f.driver, f.year, f.points
FROM final_ds f JOIN top_driver_ids t ON f.driverId = t.driverId
