"""End-to-end jobs.  Each ``(spark, data_dir)`` function reads the tables of a data
folder, runs one job and returns its result as a DataFrame."""
