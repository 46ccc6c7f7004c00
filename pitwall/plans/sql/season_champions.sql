SELECT year, driverId, driver, points, wins
FROM final_ds
QUALIFY row_number() OVER (PARTITION BY year ORDER BY points DESC, wins DESC, driverId) = 1
