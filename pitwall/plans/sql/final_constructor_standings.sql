SELECT f.year, f.constructorId, f.round, c.name AS constructor, f.points, f.position
FROM final_cs f LEFT JOIN constructors c ON f.constructorId = c.constructorId
