WITH who AS (
    SELECT driverId FROM final_ds GROUP BY driverId ORDER BY count(*) DESC, driverId LIMIT 1
),
st AS (SELECT year, driverId, points, wins FROM final_ds WHERE driverId IN (SELECT driverId FROM who)),
rs AS (SELECT year, driverId, CAST(count(DISTINCT raceId) AS BIGINT) AS races, sum(points) AS result_points
       FROM e_results WHERE driverId IN (SELECT driverId FROM who) GROUP BY year, driverId)
SELECT coalesce(st.year, rs.year) AS year, coalesce(st.driverId, rs.driverId) AS driverId,
       st.points, st.wins, rs.races, rs.result_points
FROM st FULL JOIN rs ON st.year = rs.year AND st.driverId = rs.driverId
