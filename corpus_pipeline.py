"""The corpus pipeline: from raw documents to training tokens.

``STAGES`` lists the steps in order.  Each takes (spark, docs, data_dir) and
returns the documents for the next one, which ``run`` writes and reads again, so
a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizframe.llm import exact_dedup, language_id, merge_dropout, mixing, simhash
from bizframe.llm.steps import packed, settled, unpacked
from bizframe.operators.relational import with_scalars
from bizframe.session import run_dir
from bizframe.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that resemble no language that the labelled documents teach."""
    model = language_id.learn(docs)
    found = language_id.identify(packed(docs).withColumn("text", F.col("doc.text")), model)
    return unpacked(found.where(~F.col("rejected")), docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, by four-word shingles and four bits."""
    return simhash.drop_near_copies(docs, words=4, max_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lift small sources: each keeps all its documents, and those below the mean size repeat some.

    Each source aims at the mean number of words per source, but at no less than
    all its own words and no more than twice those.  Repeated documents are repeated rows.
    """
    sized = packed(docs).select("doc", "doc.doc_id", "doc.source", F.array("doc.source").alias("sources"),
                                mixing.word_count(F.col("doc.text")).alias("size"))
    sizes = settled(sized.groupBy("source").agg(F.sum("size").alias("words")))
    targets = with_scalars(sizes, sizes.agg(F.floor(F.avg("words")).alias("mean"))).select(
        "source", F.least(F.greatest("words", "mean"), 2 * F.col("words")).alias("target"))
    mixed = mixing.mix(sized, targets, "sources", "size")
    return unpacked(mixed.where("passes > 0").withColumn("turn", F.explode(F.sequence(F.lit(1), "passes"))), docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their token ids in place of the text."""
    return merge_dropout.tokenize(docs, merge_dropout.default_model()).drop("n_chars", "lossless")


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; returns the last one's result."""
    docs, folder = read_table(spark, data_dir, "documents"), run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
