WITH best AS (
    SELECT iso3, driver, points
    FROM (SELECT iso3, driver, sum(points) AS points FROM country_results
          WHERE driver IS NOT NULL GROUP BY iso3, driver)
    QUALIFY row_number() OVER (PARTITION BY iso3 ORDER BY points DESC, driver) = 1
)
SELECT map_from_entries(list(struct_pack(k := iso3, v := struct_pack(driver := driver, points := points))
                             ORDER BY iso3)) AS choropleth_top_driver
FROM best
