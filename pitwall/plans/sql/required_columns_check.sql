WITH required(table_name, column_name) AS (
    VALUES ('races', 'raceId'), ('races', 'year'), ('races', 'round'), ('races', 'name'),
           ('results', 'raceId'), ('results', 'driverId'), ('results', 'constructorId'),
           ('results', 'position'), ('results', 'points'),
           ('drivers', 'driverId'), ('drivers', 'forename'), ('drivers', 'surname'),
           ('drivers', 'nationality'), ('drivers', 'dob'),
           ('constructors', 'constructorId'), ('constructors', 'name'), ('constructors', 'nationality'),
           ('driver_standings', 'raceId'), ('driver_standings', 'driverId'),
           ('driver_standings', 'points'), ('driver_standings', 'wins'),
           ('constructor_standings', 'raceId'), ('constructor_standings', 'constructorId'),
           ('constructor_standings', 'points'), ('constructor_standings', 'position')
)
SELECT q.table_name, q.column_name,
       EXISTS (SELECT 1 FROM information_schema.columns c
               WHERE c.table_name = q.table_name AND c.column_name = q.column_name) AS present
FROM required q
