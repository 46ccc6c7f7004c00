SELECT year, driverId, raceId, driver, points, wins FROM final_ds
