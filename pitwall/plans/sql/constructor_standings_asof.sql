WITH slots AS (
    SELECT c.year, c.round, e.constructorId
    FROM calendar c JOIN (SELECT DISTINCT year, constructorId FROM round_cs) e ON c.year = e.year
)
SELECT s.year, s.round, s.constructorId, r.round AS source_round, r.points, r.position
FROM slots s ASOF JOIN round_cs r
  ON s.year = r.year AND s.constructorId = r.constructorId AND s.round >= r.round
