"""Exact duplicates by progressive refinement: length, then a hash of the start, then a full hash.

Two texts are equal when they are identical after all white space is deleted.
A null text counts as empty, and so equals other empty texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizframe.llm.steps import SPACES, packed, settled, unpacked
from bizframe.sources.tables import read_table

HEAD_CHARS = 64
KEY = ["length", "head", "digest"]


def squeezed(text: Column) -> Column:
    """The text without white space; null gives an empty text."""
    out = F.coalesce(text, F.lit(""))
    for space in SPACES:
        out = F.replace(out, F.lit(space), F.lit(""))
    return out


def _refined(docs: DataFrame, id_col: str, text_col: str, slots: int) -> DataFrame:
    """``doc`` (all columns), ``rank`` and the columns of KEY, equal exactly for rows with equal texts.

    The first read groups by length and a hash of the first characters.  Only
    rows whose group has another member get the full hash in the second read;
    for the others the two cheap keys are already unique.  The surviving groups
    reach the tasks as a set of at most ``slots`` small numbers, so what is
    broadcast doesn't grow with the data.  Two groups that share a number only
    cause a full hash too many.  ``rank`` is smallest for the row that stays.
    """
    original = F.col(f"doc.`{text_col}`")
    keyed = packed(docs).withColumn("squeezed", squeezed(original))
    keyed = (keyed.withColumn("length", F.length("squeezed"))
             .withColumn("head", F.xxhash64(F.substring("squeezed", 1, HEAD_CHARS))))
    slot = F.pmod(F.xxhash64("length", "head"), F.lit(slots)).cast("int")
    shared = (keyed.groupBy("length", "head").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
              .select(slot.alias("slot")).distinct().withColumn("shared", F.lit(True)))
    rank = F.struct((-F.length(F.coalesce(original, F.lit("")))).alias("less"), F.col(f"doc.`{id_col}`").alias("id"))
    return (keyed.withColumn("slot", slot).join(F.broadcast(shared), "slot", "left")
            .select("doc", "length", "head", F.when(F.col("shared"), F.sha2("squeezed", 256)).otherwise("").alias("digest"),
                    rank.alias("rank")))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 carry: Sequence[str] = (), slots: int = 1 << 20) -> DataFrame:
    """One row per document: id, ``carry`` columns, ``keep_id``, ``group_size`` and ``kept``.

    ``keep_id`` is the id of the row that stays of all rows with an equal text:
    the one with the most characters in its original text, then the smallest id.
    Rows that repeat the kept id count in ``group_size`` and are all marked kept.
    Only ids and keys are shuffled, never texts.
    """
    refined = _refined(docs.select(id_col, text_col, *carry), id_col, text_col, slots)
    narrow = settled(refined.select(F.struct(*[F.col(f"doc.`{c}`") for c in (id_col, *carry)]).alias("doc"), *KEY, "rank"))
    # Settled, so that the join deals both sides out anew and can split a group with very many rows.
    groups = settled(narrow.groupBy(*KEY).agg(F.min("rank")["id"].alias("keep_id"),
                                              F.count(F.lit(1)).alias("group_size")))
    return unpacked(narrow.join(groups, KEY)
                    .withColumn("kept", F.col(f"doc.`{id_col}`").eqNullSafe(F.col("keep_id"))),
                    [id_col, *carry], "keep_id", "group_size", "kept")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      slots: int = 1 << 20) -> DataFrame:
    """``docs`` with one row per distinct text, all columns as they were.

    Copies are merged before the shuffle, so a text that a third of all rows
    share moves once per task.  Of rows that are equal in text and id, one stays.
    """
    kept = _refined(docs, id_col, text_col, slots).groupBy(*KEY).agg(F.min_by("doc", "rank").alias("doc"))
    return unpacked(kept, docs.columns)


def exact_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of equal texts and the SHA-256 of its squeezed text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    hashed = docs.withColumn("text_sha256", F.sha2(squeezed(F.col("text")), 256))
    return exact_groups(hashed, carry=["text_sha256"])
