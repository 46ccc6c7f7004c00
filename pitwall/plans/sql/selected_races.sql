SELECT raceId, year, round, race FROM sel_races
