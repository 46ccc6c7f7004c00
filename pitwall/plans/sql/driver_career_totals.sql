SELECT CAST(row_number() OVER (ORDER BY total DESC, driverId) AS BIGINT) AS rank,
       driverId, driver, total, seasons
FROM (SELECT driverId, max(driver) AS driver, sum(points) AS total,
             CAST(count(*) AS BIGINT) AS seasons
      FROM final_ds GROUP BY driverId)
