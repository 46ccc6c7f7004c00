WITH series AS (
    SELECT w.constructor, map_from_entries(list(struct_pack(k := w.year, v := w.wins) ORDER BY w.year)) AS s
    FROM wins_by_name w JOIN top_names t ON w.constructor = t.constructor
    GROUP BY w.constructor
)
SELECT map_from_entries(list(struct_pack(k := constructor, v := s) ORDER BY constructor)) AS constructor_wins
FROM series
