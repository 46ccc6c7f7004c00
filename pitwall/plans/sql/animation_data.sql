WITH recent AS (
    SELECT year FROM (SELECT DISTINCT year FROM sel_races) ORDER BY year DESC LIMIT 5
),
top10 AS (
    SELECT raceId, rn AS rank, driver, points, wins
    FROM (SELECT *, row_number() OVER (PARTITION BY raceId
                                       ORDER BY points DESC, driverId, wins DESC, driverStandingsId) AS rn
          FROM e_driver_standings WHERE year IN (SELECT year FROM recent))
    WHERE rn <= 10
),
frames AS (
    SELECT s.year, s.round, s.raceId, s.race,
           coalesce(list(struct_pack(driver := t.driver, points := t.points, wins := t.wins) ORDER BY t.rank)
                        FILTER (WHERE t.rank IS NOT NULL),
                    []::STRUCT(driver VARCHAR, points DOUBLE, wins BIGINT)[]) AS standings
    FROM sel_races s LEFT JOIN top10 t ON s.raceId = t.raceId
    WHERE s.year IN (SELECT year FROM recent)
    GROUP BY s.year, s.round, s.raceId, s.race
),
per_year AS (
    SELECT year, list(struct_pack(round := round, race := race, standings := standings) ORDER BY round, raceId)
               AS frames
    FROM frames GROUP BY year
)
SELECT map_from_entries(list(struct_pack(k := year, v := frames) ORDER BY year)) AS animation_data
FROM per_year
