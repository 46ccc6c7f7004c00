WITH chosen AS (SELECT year, constructorId FROM season_choice WHERE choice <= 10),
slots AS (SELECT c.year, c.round, e.constructorId FROM calendar c JOIN chosen e ON c.year = e.year),
snap AS (
    SELECT s.year, s.round, s.constructorId, r.points, r.position
    FROM slots s ASOF JOIN round_cs r
      ON s.year = r.year AND s.constructorId = r.constructorId AND s.round >= r.round
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY year, round
                                      ORDER BY position ASC NULLS LAST, points DESC, constructorId)
                   AS INTEGER) AS rank
    FROM snap
),
named AS (
    SELECT r.year, r.round, r.rank, c.name AS constructor, r.points
    FROM ranked r JOIN constructors c ON r.constructorId = c.constructorId
    WHERE c.name IS NOT NULL
),
per_year AS (
    SELECT year, list(struct_pack(constructor := constructor, round := round, rank := rank, points := points)
                      ORDER BY round, rank) AS ranks
    FROM named GROUP BY year
),
seasons AS (SELECT DISTINCT year FROM sel_races)
SELECT map_from_entries(list(struct_pack(
           k := s.year,
           v := coalesce(p.ranks, []::STRUCT(constructor VARCHAR, round INTEGER, rank INTEGER, points DOUBLE)[]))
       ORDER BY s.year)) AS bump_data
FROM seasons s LEFT JOIN per_year p ON s.year = p.year
