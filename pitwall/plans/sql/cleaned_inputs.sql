-- Cleaned and enriched inputs, as DuckDB common table expressions.
-- A text cell holding \N anywhere is missing; unreadable points and wins are
-- 0, unreadable positions and birth dates null. Seasons 2000 to 2024, minimum
-- age 18. Every reference query is written on top of these names.
sel_races AS (
    SELECT raceId, year, round, name AS race
    FROM races
    WHERE year BETWEEN 2000 AND 2024
),
c_results AS (
    SELECT resultId, raceId, driverId, constructorId,
           CAST(trunc(CASE WHEN isfinite(TRY_CAST(position AS DOUBLE))
                           AND NOT contains(position, '\N')
                           THEN TRY_CAST(position AS DOUBLE) END) AS INTEGER) AS position,
           CASE WHEN isfinite(TRY_CAST(points AS DOUBLE)) AND NOT contains(points, '\N')
                THEN TRY_CAST(points AS DOUBLE) ELSE 0.0 END AS points,
           positionOrder, statusId
    FROM results
),
c_drivers AS (
    SELECT driverId,
           CASE WHEN NOT contains(forename, '\N') THEN forename END AS forename,
           CASE WHEN NOT contains(surname, '\N') THEN surname END AS surname,
           CASE WHEN NOT contains(forename, '\N') THEN forename END || ' ' ||
           CASE WHEN NOT contains(surname, '\N') THEN surname END AS driver,
           CASE WHEN NOT contains(nationality, '\N') THEN nationality END AS nationality,
           CAST(year(CASE WHEN NOT contains(dob, '\N') THEN try_strptime(dob, '%Y-%m-%d') END) AS INTEGER)
               AS birth_year
    FROM drivers
),
c_driver_standings AS (
    SELECT driverStandingsId, raceId, driverId,
           CASE WHEN isfinite(TRY_CAST(points AS DOUBLE)) AND NOT contains(points, '\N')
                THEN TRY_CAST(points AS DOUBLE) ELSE 0.0 END AS points,
           CAST(trunc(CASE WHEN isfinite(TRY_CAST(wins AS DOUBLE)) AND NOT contains(wins, '\N')
                           THEN TRY_CAST(wins AS DOUBLE) ELSE 0 END) AS BIGINT) AS wins,
           position
    FROM driver_standings
),
c_constructor_standings AS (
    SELECT constructorStandingsId, raceId, constructorId,
           CASE WHEN isfinite(TRY_CAST(points AS DOUBLE)) AND NOT contains(points, '\N')
                THEN TRY_CAST(points AS DOUBLE) ELSE 0.0 END AS points,
           CAST(trunc(CASE WHEN isfinite(TRY_CAST(position AS DOUBLE))
                           AND NOT contains(position, '\N')
                           THEN TRY_CAST(position AS DOUBLE) END) AS INTEGER) AS position,
           wins
    FROM constructor_standings
),
e_results AS (
    SELECT r.resultId, r.raceId, s.year, s.round, s.race, r.driverId, d.driver, d.nationality,
           d.birth_year, r.constructorId, c.name AS constructor, r.position, r.points
    FROM c_results r
    JOIN sel_races s ON r.raceId = s.raceId
    LEFT JOIN c_drivers d ON r.driverId = d.driverId
    LEFT JOIN constructors c ON r.constructorId = c.constructorId
    WHERE d.birth_year IS NULL OR s.year - d.birth_year >= 18
),
e_driver_standings AS (
    SELECT ds.driverStandingsId, ds.raceId, s.year, s.round, ds.driverId, d.driver,
           ds.points, ds.wins
    FROM c_driver_standings ds
    JOIN sel_races s ON ds.raceId = s.raceId
    LEFT JOIN c_drivers d ON ds.driverId = d.driverId
    WHERE d.birth_year IS NULL OR s.year - d.birth_year >= 18
),
e_constructor_standings AS (
    SELECT cs.constructorStandingsId, cs.raceId, s.year, s.round, cs.constructorId,
           c.name AS constructor, cs.points, cs.position
    FROM c_constructor_standings cs
    JOIN sel_races s ON cs.raceId = s.raceId
    LEFT JOIN constructors c ON cs.constructorId = c.constructorId
),
iso_codes(nationality, iso3) AS (
    VALUES ('British', 'GBR'), ('German', 'DEU'), ('Finnish', 'FIN'), ('French', 'FRA'),
           ('Australian', 'AUS'), ('Brazilian', 'BRA'), ('Spanish', 'ESP'), ('Austrian', 'AUT'),
           ('Italian', 'ITA'), ('Dutch', 'NLD'), ('Canadian', 'CAN'), ('American', 'USA'),
           ('Mexican', 'MEX'), ('Polish', 'POL'), ('Hungarian', 'HUN'), ('Danish', 'DNK'),
           ('Swedish', 'SWE'), ('Swiss', 'CHE'), ('Belgian', 'BEL'), ('Japanese', 'JPN'),
           ('Russian', 'RUS'), ('Chinese', 'CHN'), ('Indian', 'IND'), ('Colombian', 'COL'),
           ('Venezuelan', 'VEN'), ('Monegasque', 'MCO'), ('New Zealander', 'NZL'),
           ('Argentine', 'ARG'), ('Portuguese', 'PRT'), ('Czech', 'CZE'), ('Thai', 'THA'),
           ('South African', 'ZAF'), ('Malaysian', 'MYS'), ('Indonesian', 'IDN'),
           ('Irish', 'IRL'), ('Chilean', 'CHL'), ('Uruguayan', 'URY'), ('Korean', 'KOR'),
           ('Singaporean', 'SGP'), ('American-Italian', 'USA'), ('Rhodesian', 'ZWE'),
           ('East German', 'DEU'), ('Zimbabwean', 'ZWE'), ('Liechtensteiner', 'LIE')
),
country_results AS (
    SELECT e.*, i.iso3
    FROM e_results e JOIN iso_codes i ON e.nationality = i.nationality
),
final_ds AS (
    SELECT year, driverId, raceId, driver, points, wins
    FROM (SELECT *, row_number() OVER (PARTITION BY year, driverId
                                       ORDER BY raceId DESC, points DESC, wins DESC,
                                                driverStandingsId) AS rn
          FROM e_driver_standings)
    WHERE rn = 1
),
round_cs AS (
    SELECT year, constructorId, round, points, position
    FROM (SELECT *, row_number() OVER (PARTITION BY year, constructorId, round
                                       ORDER BY points DESC, position ASC NULLS LAST,
                                                constructorStandingsId) AS rn
          FROM e_constructor_standings)
    WHERE rn = 1
),
final_cs AS (
    SELECT year, constructorId, round, points, position
    FROM (SELECT *, row_number() OVER (PARTITION BY year, constructorId ORDER BY round DESC) AS rn
          FROM round_cs)
    WHERE rn = 1
),
season_choice AS (
    SELECT year, constructorId, position, points,
           row_number() OVER (PARTITION BY year
                              ORDER BY CASE WHEN has_pos THEN position END ASC NULLS LAST,
                                       CASE WHEN NOT has_pos THEN points END DESC NULLS LAST,
                                       constructorId) AS choice
    FROM (SELECT *, count(position) OVER (PARTITION BY year) > 0 AS has_pos FROM final_cs)
),
calendar AS (
    SELECT DISTINCT year, round FROM sel_races
),
wins_by_name AS (
    SELECT year, constructor, CAST(count(*) AS BIGINT) AS wins
    FROM e_results
    WHERE position = 1 AND constructor IS NOT NULL
    GROUP BY year, constructor
),
top_names AS (
    SELECT CAST(row_number() OVER (ORDER BY wins DESC, constructor) AS INTEGER) AS rank,
           constructor, wins
    FROM (SELECT constructor, CAST(sum(wins) AS BIGINT) AS wins FROM wins_by_name GROUP BY constructor)
    ORDER BY wins DESC, constructor
    LIMIT 10
),
top_driver_ids AS (
    SELECT driverId, total,
           CAST(row_number() OVER (ORDER BY total DESC, driverId) AS INTEGER) AS rank
    FROM (SELECT driverId, sum(points) AS total FROM final_ds GROUP BY driverId)
    QUALIFY rank <= 10
)
