WITH cells AS (
    SELECT 'results' AS table_name, 'points' AS column_name, points AS v, 'number' AS kind FROM results
    UNION ALL SELECT 'results', 'position', position, 'number' FROM results
    UNION ALL SELECT 'driver_standings', 'points', points, 'number' FROM driver_standings
    UNION ALL SELECT 'driver_standings', 'wins', wins, 'number' FROM driver_standings
    UNION ALL SELECT 'constructor_standings', 'points', points, 'number' FROM constructor_standings
    UNION ALL SELECT 'constructor_standings', 'position', position, 'number' FROM constructor_standings
    UNION ALL SELECT 'drivers', 'dob', dob, 'date' FROM drivers
),
judged AS (
    SELECT table_name, column_name,
           v IS NULL OR contains(v, '\N') AS missing,
           CASE WHEN kind = 'date' THEN try_strptime(v, '%Y-%m-%d') IS NOT NULL
                ELSE coalesce(isfinite(TRY_CAST(v AS DOUBLE)), false) END AS readable
    FROM cells
)
SELECT table_name, column_name, CAST(count(*) FILTER (WHERE missing) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE NOT missing AND NOT readable) AS BIGINT) AS invalid,
       CAST(count(*) FILTER (WHERE NOT missing AND readable) AS BIGINT) AS valid
FROM judged GROUP BY table_name, column_name
