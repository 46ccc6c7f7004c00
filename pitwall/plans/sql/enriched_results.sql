SELECT * FROM e_results
