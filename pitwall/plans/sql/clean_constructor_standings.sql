SELECT * FROM c_constructor_standings
