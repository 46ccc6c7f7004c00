SELECT rank, constructor, wins FROM top_names
