SELECT DISTINCT * FROM c_results
