"""Secrets in texts, with weak candidates confirmed by complementary parts nearby.

Three kinds stand on their own: assignments such as ``token = ...``, access
identifiers and long hexadecimal runs.  Two more kinds are too common to report
alone: ``key`` (an unassigned run of 40 base64 characters) and ``endpoint`` (the host
of a URL).  A credential in several parts has an access identifier, a
secret and an endpoint, so a weak candidate counts only when an access identifier
stands within ``scope`` characters of it, and an endpoint also needs a secret (an
assignment, a hexadecimal run or a key) there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizframe.llm.steps import settled
from bizframe.sources.tables import read_table

# Keyword, separator and value of an assignment; the value needs 12 characters.
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_VALUE = 12
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
KEY = r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]*[0-9])(?=[A-Za-z0-9+/]*[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])"
ENDPOINT = r"(?<=://)[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
KINDS = ["assign", "access", "hex", "key", "endpoint"]
SPAN = "array<struct<start:int,kind:int,end:int>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _spans(text: Column, pattern: str, kind: str, value_chars: int = 0) -> Column:
    """Spans of all matches, leftmost first and not overlapping, in characters.

    The pieces between the matches and the matches themselves give the
    positions.  With ``value_chars``, matches whose second group is shorter are
    dropped after matching, so they still cover their text.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    lengths = F.arrays_zip(F.transform(between, F.length).alias("gap"), F.transform(found, F.length).alias("own"),
                           (F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(2)), F.length)
                            if value_chars else F.transform(found, F.length)).alias("value"))

    def within(block: Column, begin: Column) -> Column:
        """Ends of the matches of one block, which begins at ``begin``; the last element is where it ends."""
        return F.aggregate(block, F.array(begin), lambda ends, x: F.concat(ends, F.array(
            F.element_at(ends, -1) + x["gap"] + F.coalesce(x["own"], F.lit(0)))))

    def total(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda n, x: n + x["gap"] + F.coalesce(x["own"], F.lit(0)))

    def placed(parts: Column) -> Column:
        """Adding up positions copies those so far at every step, so it is done in blocks of about the square root."""
        width = F.ceil(F.sqrt(F.size(parts))).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / width).cast("int")),
                             lambda k: F.slice(parts, k * width + 1, width))
        return _once(blocks, lambda bs: _once(
            within(F.transform(bs, lambda b: F.struct(total(b).alias("gap"), F.lit(0).alias("own"))), F.lit(0)),
            lambda begins: F.flatten(F.zip_with(bs, F.slice(begins, 1, F.size(bs)), lambda b, begin: F.slice(
                within(b, begin), 2, F.size(b))))))

    spans = _once(lengths, lambda parts: F.zip_with(parts, placed(parts), lambda x, end: F.when(
        x["own"].isNotNull() & (x["value"] >= value_chars),
        F.struct((end - x["own"]).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end")))))
    return F.when(F.size(found) > 0, F.array_compact(spans)).otherwise(F.array().cast(SPAN))


def _linked(rows: DataFrame, scope: int) -> DataFrame:
    """Per ``__row``: the weak spans with complementary parts within ``scope`` characters.

    Each weak candidate looks at the range of positions around it, which is an
    interval join without its pairs: a window per text counts the other parts in
    the range.  Only texts that hold a weak and a strong part come here.
    """
    near = Window.partitionBy("__row").orderBy("start").rangeBetween(-scope, scope)

    def parts(*kinds: str) -> Column:
        return F.max(F.col("kind").isin([KINDS.index(k) for k in kinds])).over(near)

    spans = rows.select("__row", F.explode("__all").alias("s")).select("__row", "s.*")
    confirmed = F.when(F.col("kind") == KINDS.index("key"), parts("access")).when(
        F.col("kind") == KINDS.index("endpoint"), parts("access") & parts("assign", "hex", "key"))
    return (spans.withColumn("ok", confirmed).where("ok")
            .groupBy("__row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("__weak")))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = 400) -> DataFrame:
    """One row per document: id, ``base`` and ``spans``, arrays of (start, kind, end).

    ``base`` holds the three strong kinds, ``spans`` also the confirmed weak ones,
    both by start, then kind.  ``kind`` is a position in ``KINDS``; positions count
    characters and ``end`` is exclusive.  A null text is empty.  Rows that repeat an
    id and text get the same spans.
    """
    text = F.col("__text")
    base = F.array_sort(F.concat(_spans(text, ASSIGN, "assign", ASSIGN_VALUE), _spans(text, ACCESS, "access"),
                                 _spans(text, HEX, "hex")))
    strong = F.exists("base", lambda s: s["kind"] == KINDS.index("access"))
    weak = F.when(strong, F.concat(_spans(text, KEY, "key"), _spans(text, ENDPOINT, "endpoint")))
    found = settled(docs.select(id_col, F.coalesce(text_col, F.lit("")).alias("__text")).withColumn("base", base)
                    .withColumn("__weak", F.coalesce(weak, F.array().cast(SPAN)))
                    .select(id_col, "base", "__weak", F.xxhash64(id_col, "__text").alias("__row")))
    open_ = (found.where(F.size("__weak") > 0).dropDuplicates(["__row"])
             .select("__row", F.concat("base", "__weak").alias("__all")))
    return (found.drop("__weak").join(_linked(open_, scope), "__row", "left")
            .select(id_col, "base", F.array_sort(F.concat("base", F.coalesce("__weak", F.array().cast(SPAN))))
                    .alias("spans")))


def joined(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per strong kind, a digest of the strong spans, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(F.col("base")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
