SELECT year FROM (SELECT DISTINCT year FROM sel_races) ORDER BY year DESC LIMIT 5
