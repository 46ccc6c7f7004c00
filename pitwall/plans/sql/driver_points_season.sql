WITH ranked AS (
    SELECT t.rank, coalesce(f.driver, CAST(f.driverId AS VARCHAR)) AS label, f.year, f.points
    FROM final_ds f JOIN top_driver_ids t ON f.driverId = t.driverId
),
owner AS (SELECT label, max(rank) AS rank FROM ranked GROUP BY label),
series AS (
    SELECT r.label, map_from_entries(list(struct_pack(k := r.year, v := r.points) ORDER BY r.year)) AS s
    FROM ranked r JOIN owner o ON r.label = o.label AND r.rank = o.rank
    GROUP BY r.label
)
SELECT map_from_entries(list(struct_pack(k := label, v := s) ORDER BY label)) AS driver_points_season
FROM series
