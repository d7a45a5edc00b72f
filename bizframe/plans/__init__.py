"""Domain jobs and reports, each a plan over DataFrames.

Every module offers plain functions from input DataFrames to result
DataFrames, plus ``*_job(spark, data_dir)`` runners that read the stored
tables and apply the default parameters.
"""
