import datetime as dt
import os
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from bizframe.streaming import jobs
from bizframe.streaming.jobs import drain, read_sink, start_log_ingest, start_rate_history


def _write_employees(spark, folder, rows, k):
    spark.createDataFrame(rows, "id string, name string, rate int").coalesce(1).write.parquet(f"{folder}/b{k}")


def test_rate_history_stream_restart_adds_no_duplicates(spark, scratch):
    src = f"{scratch}/src"
    # Made-up employees for the test.
    rows = [(f"e{i:02d}", f"N{i}", 500 + i) for i in range(20)]
    batches = [rows[k::4] for k in range(4)]
    sink, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"
    for k in (0, 1):
        _write_employees(spark, src, batches[k], k)
    drain(start_rate_history(spark, f"{src}/*", sink, ckpt, "2024-01-01", max_files=1))
    assert read_sink(spark, sink).count() == len(batches[0]) + len(batches[1])
    # More rows arrive while the job is stopped; the restart takes only those.
    for k in (2, 3):
        _write_employees(spark, src, batches[k], k)
    drain(start_rate_history(spark, f"{src}/*", sink, ckpt, "2024-01-01", max_files=1))
    # A further restart with nothing new adds nothing.
    drain(start_rate_history(spark, f"{src}/*", sink, ckpt, "2024-01-01"))
    got = sorted((r["employee_id"], r["rate"], r["from_date"]) for r in read_sink(spark, sink).collect())
    assert got == sorted((i, r, dt.date(2024, 1, 1)) for i, _, r in rows)


def test_log_ingest_quarters_and_rejects(spark, scratch):
    rows = [("v", None, "open", dt.datetime(2020, 12, 31, 23), dt.date(2020, 12, 31), 1),
            ("v", None, "open", dt.datetime(2021, 5, 1), dt.date(2021, 5, 2), 2),
            ("v", None, "open", dt.datetime(2021, 5, 1), dt.date(2021, 5, 2), 2),
            ("w", "u", "pay", dt.datetime(2023, 12, 31, 23), dt.date(2024, 1, 1), 3)]
    schema = ("visitor_uuid string, user_id string, event string, datetime timestamp_ntz, log_date date,"
              " log_id long")
    for k, r in enumerate(rows):
        spark.createDataFrame([r], schema).write.parquet(f"{scratch}/src/f{k}")
    drain(start_log_ingest(spark, f"{scratch}/src/*", f"{scratch}/sink", f"{scratch}/rej", f"{scratch}/ck",
                           once=True, max_files=1))
    drain(start_log_ingest(spark, f"{scratch}/src/*", f"{scratch}/sink", f"{scratch}/rej", f"{scratch}/ck"))
    kept = read_sink(spark, f"{scratch}/sink").collect()
    assert sorted(r["log_id"] for r in kept) == [2, 2]
    assert {str(r["quarter"]) for r in kept} == {"2021-04-01"}
    assert sorted(r["log_id"] for r in read_sink(spark, f"{scratch}/rej").collect()) == [1, 3]


def test_repeated_rate_changes_survive_a_stop_in_mid_batch(spark, scratch, monkeypatch):
    schema = "id long, employee_id string, rate int, from_date date"
    # Made-up changes; two share a day, and one repeats the rate before.
    rows = [(k, f"e{k % 3}", None if k == 4 else 500 + k // 4, dt.date(2022, 1, 1 + k // 2)) for k in range(1, 25)]
    read = jobs._source

    def stopping(*args):
        """The source, whose last row ends the batch as long as the file ``ready`` is missing."""
        @F.udf("int")
        def guarded(key, rate):
            if key == 24 and not os.path.exists(f"{scratch}/ready"):
                time.sleep(2)  # the other tasks have written their files by then
                raise RuntimeError("made to stop in mid-batch")
            return rate
        return read(*args).withColumn("rate", guarded("id", "rate"))

    monkeypatch.setattr(jobs, "_source", stopping)
    start = lambda: drain(jobs.start_rate_changes(spark, f"{scratch}/src/*", f"{scratch}/sink", f"{scratch}/ckpt"))
    spark.createDataFrame(rows[::-1], schema).repartition(4, "id").write.parquet(f"{scratch}/src/1")
    with pytest.raises(StreamingQueryException):
        start()
    open(f"{scratch}/ready", "w").close()
    start()
    spark.createDataFrame(rows * 2, schema).write.parquet(f"{scratch}/src/2")
    start()
    assert read_sink(spark, f"{scratch}/sink").count() == len(rows)
    found = sorted((r["id"], r["employee_id"], r["rate"], r["old_rate"]) for r in jobs.recorded_changes(spark, f"{scratch}/sink").collect())
    by_id = {r[0]: r for r in rows}
    assert found == [(k, who, rate, by_id[k - 3][2] if k > 3 else None) for k, who, rate, _ in rows]
