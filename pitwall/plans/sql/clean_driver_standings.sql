SELECT * FROM c_driver_standings
