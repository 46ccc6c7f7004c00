WITH stats AS (
    SELECT year, iso3, round_even(sum(points) * 10, 0) / 10 AS points,
           CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins,
           CAST(count(DISTINCT driverId) AS BIGINT) AS drivers,
           CAST(count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS BIGINT) AS podiums
    FROM country_results GROUP BY year, iso3
),
per_year AS (
    SELECT year,
           map_from_entries(list(struct_pack(k := iso3, v := points) ORDER BY iso3)) AS points,
           map_from_entries(list(struct_pack(k := iso3, v := wins) ORDER BY iso3) FILTER (WHERE wins > 0)) AS wins,
           map_from_entries(list(struct_pack(k := iso3, v := drivers) ORDER BY iso3)) AS drivers,
           map_from_entries(list(struct_pack(k := iso3, v := podiums) ORDER BY iso3) FILTER (WHERE podiums > 0))
               AS podiums
    FROM stats GROUP BY year
),
seasons AS (SELECT DISTINCT year FROM sel_races)
SELECT map_from_entries(list(struct_pack(
           k := s.year,
           v := struct_pack(
               points := coalesce(p.points, map_from_entries([]::STRUCT(k VARCHAR, v DOUBLE)[])),
               wins := coalesce(p.wins, map_from_entries([]::STRUCT(k VARCHAR, v BIGINT)[])),
               drivers := coalesce(p.drivers, map_from_entries([]::STRUCT(k VARCHAR, v BIGINT)[])),
               podiums := coalesce(p.podiums, map_from_entries([]::STRUCT(k VARCHAR, v BIGINT)[]))))
       ORDER BY s.year)) AS choropleth_data
FROM seasons s LEFT JOIN per_year p ON s.year = p.year
