WITH st AS (SELECT year, driverId, points FROM final_ds),
rs AS (SELECT year, driverId, sum(points) AS points FROM e_results GROUP BY year, driverId)
SELECT coalesce(st.year, rs.year) AS year, coalesce(st.driverId, rs.driverId) AS driverId,
       st.points AS standing_points, rs.points AS result_points, st.points - rs.points AS difference
FROM st FULL JOIN rs ON st.year = rs.year AND st.driverId = rs.driverId
