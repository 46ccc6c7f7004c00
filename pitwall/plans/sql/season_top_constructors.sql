SELECT year, CAST(choice AS INTEGER) AS choice, constructorId, position, points
FROM season_choice WHERE choice <= 10
