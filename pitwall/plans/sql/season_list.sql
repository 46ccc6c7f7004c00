SELECT DISTINCT year FROM sel_races
