"""bizframe: business-data jobs and reports written as Spark DataFrame plans.

The library turns raw operational tables (flat-file exports, daily venue
reports, timesheets, delivery orders and event logs) into keyed, checked
tables and reports.  Every job is a function from DataFrames to DataFrames,
so Catalyst plans, prunes and distributes the work; jobs that must persist a
result write Parquet snapshots under a caller-supplied folder.
"""

__all__ = ["session"]
