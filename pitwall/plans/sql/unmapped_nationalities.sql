WITH d AS (
    SELECT nationality, CAST(count(*) AS BIGINT) AS drivers FROM c_drivers
    WHERE nationality IS NULL OR nationality NOT IN (SELECT nationality FROM iso_codes)
    GROUP BY nationality
),
r AS (
    SELECT nationality, CAST(count(*) AS BIGINT) AS results FROM e_results
    WHERE nationality IS NULL OR nationality NOT IN (SELECT nationality FROM iso_codes)
    GROUP BY nationality
)
SELECT d.nationality, d.drivers, coalesce(r.results, 0) AS results
FROM d LEFT JOIN r ON d.nationality IS NOT DISTINCT FROM r.nationality
