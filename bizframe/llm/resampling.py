"""Choosing training text by importance resampling.

Two generative models count hashed words and word pairs: one of texts known to
be good, one of all texts.  The ratio of a text's likelihoods under the two is its
importance.  Adding Gumbel noise to the log ratio and taking the highest keys
draws texts without replacement with odds in proportion to their importance.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizframe.llm.steps import settled
from bizframe.sources.tables import read_table

BUCKETS = 1 << 16


def ngram_buckets(text: bytes | None) -> np.ndarray:
    """Bucket of every word and every pair of neighbouring words; empty for null and blank texts."""
    words = (text or b"").split()
    one = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    two = (one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:]) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(40)
    return (np.concatenate([one, two]) % np.uint64(BUCKETS)).astype(np.int64)


def ngram_counts(docs: DataFrame, text_col: str, good_col: str) -> np.ndarray:
    """Counts per bucket over good texts (row 0) and over all texts (row 1).

    Each task sums up before the shuffle; the driver gets two numbers per bucket.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, good in zip(batch["text"], batch["good"], strict=True):
                found = np.bincount(ngram_buckets(text), minlength=BUCKETS)
                sums[1] += found
                if good:
                    sums[0] += found
        seen = np.flatnonzero(sums[1])
        yield pd.DataFrame({"bucket": seen, "good": sums[0, seen], "every": sums[1, seen]})

    parts = (docs.select(F.col(text_col).cast("binary").alias("text"), F.col(good_col).alias("good"))
             .mapInPandas(count, "bucket long, good long, every long"))
    out = np.zeros((2, BUCKETS), np.int64)
    for bucket, good, every in parts.groupBy("bucket").agg(F.sum("good"), F.sum("every")).collect():
        out[:, bucket] = good, every
    return out


def highest(scored: DataFrame, key: str, count: int) -> float:
    """The ``count``-th highest value of ``key``, found by counting in ever finer ranges.

    The driver sees counts per range, and values once a range holds at most 10,000 rows.
    """
    low, high = scored.agg(F.min(key), F.max(key)).first()
    left = count
    while True:
        width = (high - low) / 1000
        inside = scored.where(F.col(key).between(low, high))
        if not width or low + width == low:
            return low
        bins = sorted(inside.groupBy(F.least(F.floor((F.col(key) - low) / width), F.lit(999))).count().collect(),
                      reverse=True)
        for place, n in bins:
            if n >= left:
                break
            left -= n
        at = F.least(F.floor((F.col(key) - low) / width), F.lit(999)) == place
        if n <= 10_000:
            return sorted((r[0] for r in inside.where(at).select(key).collect()), reverse=True)[left - 1]
        low, high = inside.where(at).agg(F.min(key), F.max(key)).first()


def resample(docs: DataFrame, good_col: str, share: float, seed: int = 0, span: int = 100,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with ``log_ratio``, ``key`` and ``chosen`` for a sample of ``share`` of all rows.

    ``good_col`` marks the texts that the target model learns from; null means no.
    ``log_ratio`` is the mean per word or pair; the draw weighs each text as if it had
    ``span`` of them, so long texts have no edge.  Texts without words have
    ratio 0.  The noise comes from a seeded hash of the id, so reruns agree; rows
    tied at the cut are all chosen.
    """
    counts = ngram_counts(docs, text_col, good_col) + 1.0
    odds = np.log(counts / counts.sum(axis=1, keepdims=True))
    gain = docs.sparkSession.sparkContext.broadcast(odds[0] - odds[1])

    @F.pandas_udf("double")
    def mean_ratio(texts: pd.Series) -> pd.Series:
        found = (gain.value[ngram_buckets(t)] for t in texts)
        return pd.Series([float(x.mean()) if len(x) else 0.0 for x in found], dtype="float64")

    even = (F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = settled(docs.select(id_col, mean_ratio(F.col(text_col).cast("binary")).alias("log_ratio"))
                     .withColumn("key", F.col("log_ratio") * span - F.log(-F.log(even))))
    size = scored.count()
    cut = highest(scored, "key", max(1, round(share * size))) if size else 0.0
    return scored.withColumn("chosen", F.col("key") >= cut)


def resample_job(spark: SparkSession, data_dir: str, good_rows: int = 20_000) -> DataFrame:
    """Resample all documents towards those labelled good, as large a share as is good among the labelled.

    The target model learns from at most ``good_rows`` labelled documents, taken by
    a hash of their id; the model of all texts reads every document.
    """
    labels = read_table(spark, data_dir, "labels").where("quality IS NOT NULL")
    share = labels.agg(F.avg((F.col("quality") == 1).cast("int"))).first()[0] or 0.0
    good = (labels.where("quality = 1").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(good_rows).withColumn("good", F.lit(True)))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return resample(docs.join(F.broadcast(good), "doc_id", "left"), "good", share)
