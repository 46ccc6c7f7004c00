SELECT t.rank, w.constructor, w.year, w.wins
FROM wins_by_name w JOIN top_names t ON w.constructor = t.constructor
