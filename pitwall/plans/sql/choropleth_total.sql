WITH stats AS (
    SELECT iso3, round_even(sum(points) * 10, 0) / 10 AS points,
           CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins,
           CAST(count(DISTINCT driverId) AS BIGINT) AS drivers,
           CAST(count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS BIGINT) AS podiums
    FROM country_results GROUP BY iso3
)
SELECT struct_pack(
    points := map_from_entries(list(struct_pack(k := iso3, v := points) ORDER BY iso3)),
    wins := map_from_entries(list(struct_pack(k := iso3, v := wins) ORDER BY iso3) FILTER (WHERE wins > 0)),
    drivers := map_from_entries(list(struct_pack(k := iso3, v := drivers) ORDER BY iso3)),
    podiums := map_from_entries(list(struct_pack(k := iso3, v := podiums) ORDER BY iso3) FILTER (WHERE podiums > 0))
) AS choropleth_total
FROM stats
