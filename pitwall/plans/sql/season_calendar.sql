SELECT year, round, CAST(count(*) AS BIGINT) AS races FROM sel_races GROUP BY year, round
