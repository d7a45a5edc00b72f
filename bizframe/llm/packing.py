"""Packing token runs of uneven length into as few sequences of one length as possible.

A configuration is a multiset of lengths that fit into one sequence.  The fewest
sequences are a linear program over all configurations: use each some number of
times so that every length in the histogram is covered.  There are far too many to
list, so a knapsack over the sequence length prices them by the current weight of
each length and returns the best.  Lengths lose weight by a factor as they are
covered, which steers the next configurations to the others.  The solution is
rounded down, and best fit places what is left.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator, Mapping
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bizframe.llm.steps import packed, settled, unpacked
from bizframe.sources.tables import read_table

# How byte-level vocabularies of this family cut a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_ID = 2
PART = 1 << 20
# A space between two other characters always begins a new word, so a text can be encoded in parts.
CUT = re.compile(r"(?<=\S)(?= \S)")
WIDE_GAP = re.compile(r"\s{100000}")
FLUSH_TOKENS = 1 << 20


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@cache
def _encoders(path: str) -> tuple[tiktoken.Encoding, Tokenizer]:
    """Two encoders of one vocabulary, with equal results: a fast one, and one for very wide gaps."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
    # The file spells printable bytes as themselves and the others as the characters from U+0100 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain}
    byte |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    special = tokenizer.get_added_tokens_decoder()
    ranks = {bytes(byte[c] for c in piece): n for piece, n in tokenizer.get_vocab().items() if n not in special}
    return tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}), tokenizer


def encode(text: str | None, path: str) -> np.ndarray:
    """The token ids of a whole text; null is empty."""
    fast, thorough = _encoders(path)
    out, at, text = [np.zeros(0, "<u4")], 0, text or ""
    while at < len(text):
        cut = CUT.search(text, at + PART)
        end = cut.start() if cut else len(text)
        part = text[at:end]
        out.append(np.array(thorough.encode(part, add_special_tokens=False).ids if WIDE_GAP.search(part)
                            else fast.encode_ordinary(part), "<u4"))
        at = end
    return np.concatenate(out)


def token_pieces(docs: DataFrame, capacity: int, tokenizer: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Every document's tokens and an end mark, cut into pieces of at most ``capacity`` tokens.

    Returns the id, ``piece`` (from 0), ``start`` (tokens before it), ``length`` and ``tokens``
    (little-endian 32-bit ids).  Only longer documents are cut; all pieces but the
    first are then full.  A null text is empty and leaves just the end mark.
    Rows that repeat an id are documents of their own.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["id", "piece", "start", "length", "tokens"]
        rows, held = [], 0
        for batch in batches:
            for doc, text in zip(batch["id"], batch["text"], strict=True):
                ids = np.append(encode(text, tokenizer), np.uint32(END_ID)).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                ends = range(first, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = end - (capacity if piece else first)
                    rows.append((doc, piece, start, end - start, ids[start:end].tobytes()))
                    held += end - start
                    if held >= FLUSH_TOKENS:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
        yield pd.DataFrame(rows, columns=names)

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(cut, f"id {kind}, piece int, start long, length long, tokens binary")
            .withColumnRenamed("id", id_col))


def _priced(weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every room up to the capacity: the greatest weight that fits, and one length in it, the longest of equals."""
    capacity = len(weight) - 1
    lengths = np.flatnonzero(weight > 0)[::-1]
    value, best, pick = weight[lengths], np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    fits = np.searchsorted(-lengths, -np.arange(capacity + 1))
    for room in range(1, capacity + 1):
        if (k := fits[room]) < len(lengths):
            total = value[k:] + best[room - lengths[k:]]
            j = int(total.argmax())
            best[room], pick[room] = total[j], lengths[k + j]
    return best, pick


def _solved(counts: np.ndarray, per_price: int = 32) -> list[tuple[int, list[int]]]:
    """Configurations and how often to use each, never more than ``counts`` allows.

    The weight of a length is the length times a factor that shrinks as the length is
    covered.  The factor stays so near one that a fuller sequence always weighs more.
    From one pricing come the best configurations through up to ``per_price`` lengths.
    """
    capacity, left, used = len(counts) - 1, counts.copy(), []
    while (left > 0).any():
        open_ = left / np.maximum(counts, 1)
        weight = np.where(left > 0, np.arange(capacity + 1) * np.exp((open_ - 1) / capacity), 0.0)
        best, pick = _priced(weight)
        fullest, found = math.ceil(best[capacity] - 1e-9), 0
        for length in np.flatnonzero(left > 0)[::-1].tolist():
            if math.ceil(weight[length] + best[capacity - length] - 1e-9) < fullest:
                continue
            chosen, room = [length], capacity - length
            while room and pick[room]:
                chosen.append(int(pick[room]))
                room -= chosen[-1]
            lengths, each = np.unique(chosen, return_counts=True)
            if times := int((left[lengths] // each).min()):
                left[lengths] -= each * times
                used.append((times, chosen))
                found += 1
                if found == per_price:
                    break
        if not found:
            break
    return used


def _best_fit(counts: np.ndarray) -> list[tuple[int, list[int]]]:
    """Longest first, each into the fullest sequence with room; equal sequences are handled as one."""
    capacity, open_ = len(counts) - 1, {}
    for length in range(capacity, 0, -1):
        n = int(counts[length])
        while n:
            room = next((r for r in range(length, capacity + 1) if open_.get(r)), None)
            times, chosen = open_[room].pop() if room else (n // min(n, capacity // length), [])
            each = 1 if room else min(n, capacity // length)
            room = room or capacity
            placed = min(times, n)
            if times > placed:
                open_[room].append((times - placed, chosen))
            open_.setdefault(room - each * length, []).append((placed, chosen + [length] * each))
            n -= placed * each
    return [entry for entries in open_.values() for entry in entries]


def configurations(histogram: Mapping[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """How to fill sequences: (number of sequences, lengths in each), covering the histogram exactly.

    The solved program is rounded down whole and at a half, a quarter and so on; best
    fit packs the rest, and the variant with the fewest sequences counts.  The work
    and the result depend on the number of lengths, not on the number of pieces.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        counts[length] = n
    solved, variants = _solved(counts), []
    for halvings in range(6):
        left, out = counts.copy(), []
        for times, chosen in solved:
            if times := times >> halvings:
                out.append((times, chosen))
                np.subtract.at(left, chosen, times)
        variants.append(out + _best_fit(left))
    return min(variants, key=lambda v: sum(times for times, _ in v))


def _seats(plan: list[tuple[int, list[int]]], counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Where the pieces go when they are numbered by length, then by rank.

    Per share of a length in a configuration: the first such number, pieces in each
    sequence, the first sequence and the offset there.
    """
    at, sequence, rows = np.cumsum(counts) - counts, 0, []
    for times, chosen in plan:
        offset = 0
        for length, each in sorted(pd.Series(chosen).value_counts().items(), reverse=True):
            rows.append((at[length], each, sequence, offset))
            at[length] += each * times
            offset += each * length
        sequence += times
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 4).T)


def pack(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` (from 0) and ``offset``, their place in it, gapless from 0.

    Lengths run from 1 to ``capacity``; any other raises an error.  The driver gets the
    histogram, at most one row per length, and sends back a plan of bounded size.
    Pieces are numbered within their task and length, so that no length, however
    common, is gathered in one place.
    """
    @F.pandas_udf("long")
    def rank(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        seen: dict[int, int] = {}
        for lengths in batches:
            yield lengths.groupby(lengths).cumcount() + lengths.map(seen).fillna(0).astype("int64")
            for length, n in lengths.value_counts().items():
                seen[length] = seen.get(length, 0) + n

    length = F.coalesce(F.col(f"doc.`{length_col}`"), F.lit(0)).cast("long")
    ranked = settled(packed(pieces).withColumn("length", length).withColumn("rank", rank("length"))
                     .withColumn("task", F.spark_partition_id()))
    sizes = ranked.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    histogram = {r["length"]: r["n"] for r in sizes.where(F.col("length").between(1, capacity))
                 .groupBy("length").agg(F.sum("n").alias("n")).collect()}
    if sizes.where(~F.col("length").between(1, capacity)).limit(1).count():
        raise ValueError(f"a piece has a length outside 1 to {capacity}")
    counts = np.array([histogram.get(k, 0) for k in range(capacity + 1)], np.int64)
    shared = ranked.sparkSession.sparkContext.broadcast(
        (np.cumsum(counts) - counts, *_seats(configurations(histogram, capacity), counts)))

    @F.pandas_udf("sequence_id long, offset long")
    def seat(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        before, first, each, sequence, offset = shared.value
        number = before[lengths.to_numpy()] + ranks.to_numpy()
        share = np.searchsorted(first, number, side="right") - 1
        turn, place = np.divmod(number - first[share], each[share])
        return pd.DataFrame({"sequence_id": sequence[share] + turn, "offset": offset[share] + place * lengths.to_numpy()})

    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    placed = (ranked.join(sizes.select("length", "task", earlier.alias("earlier")), ["length", "task"])
              .withColumn("seat", seat("length", F.col("rank") + F.col("earlier"))))
    return unpacked(placed.select("doc", "seat.*"), pieces.columns, "sequence_id", "offset")


def sequences(placed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and ``tokens``, ready to train on."""
    in_order = F.array_sort(F.collect_list(F.struct("offset", "tokens")))
    return placed.groupBy("sequence_id").agg(
        F.aggregate(in_order, F.lit(b""), lambda done, piece: F.concat(done, piece["tokens"])).alias("tokens"))


def pack_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens; the tokens appear as a checksum."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"), 1024, default_tokenizer())
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32")), 1024)
