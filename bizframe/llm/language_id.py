"""Language identification by the nearest of several centroids per language.

Texts become TF-IDF vectors over hashed runs of one to three characters.  Every
language has a few centroids, since news, lists and chat in one language
differ.  A text takes the language of the centroid with the highest cosine, and is
rejected when even that one is too far away.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizframe.llm.steps import hand_back_memory, packed, settled, unpacked
from bizframe.sources.tables import read_table

DIMS = 1 << 13
PIECE = 1 << 18
UNKNOWN = "und"
BETWEEN = re.compile(r"[\W\d_]+")
FULL_CHARS = 300


class Model(NamedTuple):
    languages: list[str]  # per centroid
    centroids: np.ndarray
    floors: np.ndarray  # lowest cosine that a text of the centroid's language may have
    idf: np.ndarray


def char_counts(text: str | None) -> np.ndarray:
    """How often each hashed run of one to three characters occurs in the whole lower-cased text.

    Everything between two words counts as one space, so marks and digits don't matter.
    """
    chars = np.frombuffer(BETWEEN.sub(" ", (text or "").lower()).encode("utf-32-le", "replace"), np.uint32)
    out = np.zeros(DIMS, np.int64)
    for at in range(0, len(chars), PIECE):
        run = chars[at:at + PIECE + 2]  # runs that begin in this piece may end in the next
        start = min(PIECE, len(run))
        code = run[:start] * np.uint32(2654435761)
        for size in (1, 2, 3):
            if size > 1:
                tail = run[size - 1:start + size - 1]
                code = (code[:len(tail)] ^ tail) * np.uint32(2246822519)
            out += np.bincount(code >> np.uint32(19), minlength=DIMS)
    return out


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    out = np.sqrt(counts) * idf
    return out / max(np.linalg.norm(out), 1e-12)


def _reach(texts: Sequence[str]) -> np.ndarray:
    """How near a text can come to its language's centroids, by its length: short ones share fewer runs with them."""
    return np.sqrt(np.minimum(1.0, np.array([len(t) for t in texts]) / FULL_CHARS))


def _cluster(x: np.ndarray, count: int) -> np.ndarray:
    """Centroids of unit vectors by cosine; each starts at the vector farthest from those before it."""
    centre = x.mean(axis=0)
    picked = [centre / max(np.linalg.norm(centre), 1e-12)]
    for _ in range(min(count, len(x)) - 1):
        picked.append(x[np.argmin(np.max(x @ np.stack(picked).T, axis=1))])
    out = np.stack(picked)
    for _ in range(10):
        near = np.argmax(x @ out.T, axis=1)
        for k in set(near.tolist()):
            mean = x[near == k].mean(axis=0)
            out[k] = mean / max(np.linalg.norm(mean), 1e-12)
    return out


def learn(docs: DataFrame, centroids: int = 3, rows_per_language: int = 500, slack: float = 0.6,
          id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Model:
    """Fit on at most ``rows_per_language`` labelled texts of each language, taken by a hash of their id.

    Rows without a text or a language are left out.  A language's floor is ``slack`` times the
    cosine that all but one in a hundred of its texts reach when they are held out, less
    for short texts.  Texts in a language that wasn't learned mostly stay below it.
    """
    usable = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    # Twice as many rows as needed pass by their hash, so that a common language isn't ranked as a whole.
    drawn = F.shiftrightunsigned(F.xxhash64("id"), 1)
    most = (usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
            .select("lang", (F.lit(2.0 ** 64) * rows_per_language / F.col("n")).alias("most")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(drawn, "id"))
    picked = (usable.select("id", "lang").join(most, "lang").where(drawn <= F.col("most"))
              .withColumn("rank", rank).where(F.col("rank") <= rows_per_language))
    sample = settled(usable.join(F.broadcast(picked.select("id").distinct()), "id", "left_semi"))

    def seen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, rows = np.zeros(DIMS, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                sums += char_counts(text) > 0
                rows += 1
        yield pd.DataFrame({"dim": np.append(np.flatnonzero(sums), -1), "n": np.append(sums[sums > 0], rows)})

    found = dict(sample.select("text").mapInPandas(seen, "dim int, n long").groupBy("dim").sum("n").collect())
    idf = np.log((1 + found.get(-1, 0)) / (1 + np.array([found.get(d, 0) for d in range(DIMS)]))) + 0.1

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        texts = rows["text"].head(4 * rows_per_language).tolist()
        x = np.stack([_weighted(char_counts(t), idf).astype(np.float32) for t in texts])
        out, held = _cluster(x, centroids), slice(0, None, 3)
        rest = np.delete(x, held, axis=0)
        near = x[held] @ (_cluster(rest, centroids) if len(rest) else out).T
        floor = slack * float(np.quantile(near.max(axis=1) / np.maximum(_reach(texts[held]), 0.01), 0.01))
        found = pd.DataFrame({"lang": rows["lang"].iloc[0], "floor": floor, "centroid": list(out)})
        del x, rest
        hand_back_memory()
        return found

    parts = sorted(sample.groupBy("lang").applyInPandas(fit, "lang string, floor double, centroid array<double>")
                   .collect(), key=lambda r: (r["lang"], r["centroid"]))
    return Model([r["lang"] for r in parts], np.array([r["centroid"] for r in parts]).reshape(-1, DIMS),
                 np.array([r["floor"] for r in parts]), idf)


def identify(docs: DataFrame, model: Model, text_col: str = "text",
             names: Sequence[str] = ("lang_pred", "score", "rejected")) -> DataFrame:
    """``docs`` with the nearest language, its cosine (0 to 1) and whether the text is rejected.

    These columns are called ``names`` and replace others of the same name.
    Null texts and texts without a letter get ``und``, score 0, and are rejected,
    as is everything when the model knows no language.  Reads nothing but the text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.pandas_udf("language string, score double, rejected boolean")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        languages, centroids, floors, idf = shared.value
        out = []
        for text in texts:
            if text is None or not languages or not any(map(str.isalpha, text)):
                out.append((UNKNOWN, 0.0, True))
                continue
            close = centroids @ _weighted(char_counts(text), idf)
            best = int(np.argmax(close))
            far = close[best] < floors[best] * _reach([text])[0]
            out.append((languages[best], min(1.0, max(0.0, float(close[best]))), bool(far)))
        hand_back_memory()
        return pd.DataFrame(out, columns=["language", "score", "rejected"])

    found = packed(docs).withColumn("found", nearest(F.col(f"doc.`{text_col}`")))
    named = [F.col("found")[f].alias(n) for f, n in zip(("language", "score", "rejected"), names, strict=True)]
    return unpacked(found.select("doc", *named), docs.columns, *names)


def identify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones; the rest are held out."""
    docs = (read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
            .withColumn("held_out", F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1))
    model = learn(docs.where(~F.col("held_out")))
    return identify(docs.select("doc_id", "text", "held_out"), model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected")
