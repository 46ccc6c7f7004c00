SELECT * FROM e_driver_standings
