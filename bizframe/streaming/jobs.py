"""Streaming versions of the rate history and the event-log quarter ingest.

All read a folder of Parquet files as a stream and append to a Parquet file
sink.  The sink's commit log and the query checkpoint make every micro-batch
exactly-once: a stopped or crashed run restarted on the same checkpoint
resumes after the last committed batch, so the final table has every source
row once.  ``availableNow`` drains what is there and stops, which suits
scheduled runs; the same code runs continuously with a processing-time
trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bizframe.functions.dates import date_lit
from bizframe.plans.user_logs import LOG_COLUMNS, QUARTER_RANGE, quarter_of


def _source(spark: SparkSession, folder: str, pattern: str | None, max_files: int | None) -> DataFrame:
    """Parquet files under ``folder`` as a stream.

    With ``pattern``, a glob, only the files and folders in it that match are read, so a
    stored table streams completely whether it is one file or a folder of part files.
    """
    path = f"{folder.rstrip('/')}/{pattern}" if pattern else folder
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def history_rows(employees: DataFrame, as_of: str) -> DataFrame:
    """One history row per arriving employee row, dated ``as_of``."""
    return employees.select(F.col("id").alias("employee_id"), F.col("rate").cast("int").alias("rate"),
                            date_lit(as_of).alias("from_date"))


def start_rate_history(spark: SparkSession, source: str, sink: str, checkpoint: str, as_of: str,
                       once: bool = False, max_files: int | None = None, pattern: str | None = None
                       ) -> StreamingQuery:
    """Start the history stream from employee rows under folder ``source`` into ``sink``."""
    rows = history_rows(_source(spark, source, pattern, max_files), as_of)
    writer = rows.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(once=True) if once else writer.trigger(availableNow=True)
    return writer.outputMode("append").start()


def start_log_ingest(spark: SparkSession, source: str, sink: str, rejected: str, checkpoint: str,
                     lo: str = QUARTER_RANGE[0], hi: str = QUARTER_RANGE[1], once: bool = False,
                     max_files: int | None = None, pattern: str | None = None) -> list[StreamingQuery]:
    """Start the ingest: in-range rows append into quarter partitions of ``sink``,
    the rest into ``rejected``.  Each sink has its own checkpoint folder."""
    logs = _source(spark, source, pattern, max_files).select(*LOG_COLUMNS)
    inside = (F.col("log_date") >= date_lit(lo)) & (F.col("log_date") < date_lit(hi))
    kept = logs.where(inside).withColumn("quarter", quarter_of(F.col("log_date")))
    out = logs.where(~inside | F.col("log_date").isNull())
    queries = []
    for df, path, name, parts in ((kept, sink, "kept", ["quarter"]), (out, rejected, "rejected", [])):
        writer = (df.writeStream.format("parquet").option("path", path)
                  .option("checkpointLocation", f"{checkpoint}/{name}").outputMode("append"))
        if parts:
            writer = writer.partitionBy(*parts)
        writer = writer.trigger(once=True) if once else writer.trigger(availableNow=True)
        queries.append(writer.start())
    return queries


def start_rate_changes(spark: SparkSession, source: str, sink: str, checkpoint: str, repeats_within: str = "7 days",
                       max_files: int | None = None, pattern: str | None = None) -> StreamingQuery:
    """Record each rate change (id, employee_id, rate, from_date) once, however often it is delivered.

    The ids seen are kept as state, for ``repeats_within`` after a delivery, so the state
    does not grow with the history.  ``recorded_changes`` removes repeats that come later still.
    """
    rows = _source(spark, source, pattern, max_files).select("id", "employee_id", "from_date", "rate")
    once = (rows.withColumn("delivered_at", F.current_timestamp()).withWatermark("delivered_at", repeats_within)
            .dropDuplicatesWithinWatermark(["id"]))
    return (once.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).outputMode("append").start())


def recorded_changes(spark: SparkSession, sink: str) -> DataFrame:
    """The recorded changes with ``old_rate``, the rate that each replaced.

    The rate before is that of the employee's previous change by date, then id, so it
    is looked up when reading: an earlier change may be delivered after a later one.
    """
    before = Window.partitionBy("employee_id").orderBy("from_date", "id")
    return (read_sink(spark, sink).dropDuplicates(["id"]).withColumn("old_rate", F.lag("rate").over(before))
            .select("id", "employee_id", "from_date", "rate", "old_rate"))


def drain(queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait until the given queries have processed what was available and stopped."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def read_sink(spark: SparkSession, sink: str) -> DataFrame:
    """Committed rows of a file sink (files of unfinished batches are ignored)."""
    return spark.read.parquet(sink)
