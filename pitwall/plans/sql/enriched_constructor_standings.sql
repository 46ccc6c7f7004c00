SELECT * FROM e_constructor_standings
