SELECT * FROM c_results
