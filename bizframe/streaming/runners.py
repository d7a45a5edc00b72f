"""Runnable stream jobs over the stored tables: drain once and return the sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizframe.plans.user_logs import LOG_COLUMNS
from bizframe.session import run_dir
from bizframe.streaming.jobs import drain, read_sink, start_log_ingest, start_rate_history

AS_OF = "2024-01-01"
# The brackets make each table's name a glob: a stream takes a single file only that way.


def rate_history_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the employees table into the rate history and return the drained sink."""
    root = run_dir(spark, "rate_history_stream")
    drain(start_rate_history(spark, data_dir, f"{root}/sink", f"{root}/checkpoint", AS_OF,
                             pattern="employees.parque[t]"))
    return read_sink(spark, f"{root}/sink").select("employee_id", "rate", "from_date")


def log_ingest_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log into quarter partitions and return the drained in-range sink."""
    root = run_dir(spark, "user_logs_stream")
    drain(start_log_ingest(spark, data_dir, f"{root}/sink", f"{root}/rejected", f"{root}/checkpoint",
                           pattern="user_logs.parque[t]"))
    return (read_sink(spark, f"{root}/sink").withColumn("quarter", F.col("quarter").cast("date"))
            .select(*LOG_COLUMNS, "quarter"))
