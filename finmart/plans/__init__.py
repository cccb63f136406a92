"""Jobs: each reads the tables of a data folder and returns one report table as a DataFrame.

Every job has the signature ``job(spark, data_dir, settings=DEFAULT_SETTINGS)``.
"""
