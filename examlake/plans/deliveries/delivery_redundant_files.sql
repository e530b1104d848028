SELECT * FROM redundant_files
