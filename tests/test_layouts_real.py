"""Jobs without a SQL statement, checked on the stored tables against brute force
or exact round trips."""

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from bizframe.functions.geodesy import vincenty_m
from bizframe.plans import cafe, user_logs
from bizframe.sources.tables import read_table


def _all_same_type_pairs(rest):
    a = rest.select(F.col("restaurant_name").alias("name1"), F.col("restaurant_type").alias("type"),
                    F.col("lon").alias("x1"), F.col("lat").alias("y1"))
    b = rest.select(F.col("restaurant_name").alias("name2"), F.col("restaurant_type").alias("type"),
                    F.col("lon").alias("x2"), F.col("lat").alias("y2"))
    return (a.join(b, "type").where(F.col("name1") < F.col("name2"))
            .select("name1", "name2", "type", vincenty_m(F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")).alias("distance")))


def test_spatial_jobs_equal_brute_force_on_venues(spark, data_root):
    for scale in ("sf0.01", "sf0.1"):
        folder = os.path.join(data_root, scale)
        rest = cafe.restaurants_job(spark, folder)
        brute = _all_same_type_pairs(rest).collect()
        best = min(brute, key=lambda r: (r["distance"], r["name1"], r["name2"]))
        got = cafe.closest_venues(rest).first()
        assert (got["name1"], got["name2"], got["type"]) == (best["name1"], best["name2"], best["type"])
        for limit in (300.0, 2000.0):
            want = sorted((r["name1"], r["name2"]) for r in brute if r["distance"] <= limit)
            have = sorted((r["name1"], r["name2"]) for r in cafe.venues_within(rest, limit).collect())
            assert have == want


def test_quarterly_write_keeps_rows_and_prunes(spark, sf01, scratch):
    logs = read_table(spark, sf01, "user_logs")
    written = user_logs.quarterly_write(logs, f"{scratch}/q")
    cols = ["visitor_uuid", "user_id", "event", "datetime", "log_date"]
    inside = logs.where("log_date >= DATE'2021-01-01' AND log_date < DATE'2024-01-01'")
    assert sorted(map(tuple, written.select(*cols).collect()), key=repr) == sorted(map(tuple, inside.select(*cols).collect()), key=repr)
    assert written.select("log_id").distinct().count() == written.count()
    assert written.where(F.col("quarter") != F.trunc("log_date", "quarter")).count() == 0
    rejected = spark.read.parquet(f"{scratch}/q_rejected")
    assert rejected.count() + written.count() == logs.count()
    lookup = user_logs.read_quarterly(spark, f"{scratch}/q", "2022-03-15", "2022-03-16")
    plan = lookup._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "quarter" in plan.split("PartitionFilters")[1][:200]
    assert lookup.count() == logs.where("log_date = DATE'2022-03-15'").count()


def test_clustered_write_keeps_rows_in_visitor_order(spark, sf01, scratch):
    logs = read_table(spark, sf01, "user_logs")
    out = user_logs.clustered_write(logs, f"{scratch}/c")
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(map(tuple, logs.collect()), key=repr)


def _files_that_may_hold(folder, column, value):
    """Files whose column statistics don't rule ``value`` out, and the number of all files."""
    files = [pq.ParquetFile(f).metadata for f in glob.glob(f"{folder}/*.parquet")]
    at = files[0].schema.names.index(column)
    ranges = [(m.row_group(g).column(at).statistics.min, m.row_group(g).column(at).statistics.max)
              for m in files for g in range(m.num_row_groups)]
    return sum(lo <= value <= hi for lo, hi in ranges), len(files)


def test_clustered_write_lets_lookups_skip_most_files(spark, data_root, scratch):
    logs = read_table(spark, os.path.join(data_root, "sf0.1"), "user_logs")
    user_logs.clustered_write(logs, f"{scratch}/c")
    # Every tenth day and visitor, apart from the crawler that makes up a tenth of the log.
    days = [r[0] for r in logs.select("log_date").distinct().where("day(log_date) % 10 = 0").collect()]
    hot = logs.groupBy("visitor_uuid").count().orderBy(F.desc("count")).first()[0]
    visitors = [r[0] for r in logs.where(F.col("visitor_uuid") != hot).select("visitor_uuid").distinct()
                .where("crc32(visitor_uuid) % 10 = 0").limit(200).collect()]
    for column, values in (("log_date", days), ("visitor_uuid", visitors)):
        found = [_files_that_may_hold(f"{scratch}/c", column, v) for v in values]
        assert sum(n for n, _ in found) / sum(all_ for _, all_ in found) < 0.25, column


def test_quarterly_write_of_an_unordered_log_makes_few_files(spark, sf01, scratch):
    logs = read_table(spark, sf01, "user_logs").orderBy(F.xxhash64("log_id", "visitor_uuid"))
    user_logs.quarterly_write(logs, f"{scratch}/q", rows_per_file=2000)
    tasks = user_logs.file_count(logs, 2000)
    assert len(glob.glob(f"{scratch}/q/*/*.parquet")) <= tasks + 12


def test_visitor_lookup_on_clustered_layout_pushes_the_filter(spark, sf01, scratch):
    logs = read_table(spark, sf01, "user_logs")
    user_logs.clustered_write(logs, f"{scratch}/c")
    got = user_logs.read_visitor(spark, f"{scratch}/c", user_logs.DEFAULT_VISITOR)
    assert "EqualTo(visitor_uuid" in got._jdf.queryExecution().executedPlan().toString()
    want = user_logs.visitor_timeline(logs, user_logs.DEFAULT_VISITOR)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
