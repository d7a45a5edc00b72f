"""SentencePiece encoding with seeded merge dropout, and exact decoding.

A text is cut into words, and each word is built up from characters by merging
neighbours, best-scored piece first.  Dropout skips some merges, so the same
word gets different pieces each time it occurs, which makes a trained model robust.
Which merges are skipped follows from a hash of the document's id and the word's
place in the document, so reruns agree.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructType

from bizframe.llm.steps import hand_back_memory, packed, unpacked
from bizframe.sources.tables import read_table

MARK = "▁"
MARK_BYTES = MARK.encode()
LETTER = r"[^\W\d_²³¹]"
# Pieces hold spaces only in front.  Most vocabularies also never mix letters with other characters;
# then shorter parts suffice, and the same parts come up more often.
WORDS = re.compile(" *[^ ]+| +")
LETTER_RUNS = re.compile(rf" *{LETTER}+| *(?:(?! )[\W\d_²³¹])+| +")
MIXED = re.compile(rf"{LETTER}(?!{LETTER})(?s:.)|(?!{MARK})[\W\d_²³¹]{LETTER}")
# Words up to this length are merged many at a time, longer ones each by an agenda.  A word offers fewer
# than three merges per character, so the skipped ones of a short word fit into 64 bits.
SHORT = 20
KEPT_CUTS = 150_000
TOGETHER = 4096  # words merged at a time
WAITING_PARTS = 300_000
ROWS = 1000
NEVER = np.iinfo(np.int64).max
RAW = 1 << 24  # marks a character without a piece
NO_PIECE = RAW - 1  # fills places without a character


class Vocabulary:
    """Pieces of a merge-type model with byte fallback, and the merges that lead to them."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [model.id_to_piece(i) for i in range(model.vocab_size())]
        self.spelled = [bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace(MARK, " ").encode()
                        for i, n in enumerate(names)]
        self.first_byte = next(i for i in range(len(names)) if model.is_byte(i))
        ids = {n: i for i, n in enumerate(names)
               if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        self.parts = WORDS if any(map(MIXED.search, ids)) else LETTER_RUNS
        self.of_char = np.arange(RAW, RAW + 0x110000, dtype=np.int32)
        for name, i in ids.items():
            if len(name) == 1:
                self.of_char[ord(name)] = i
        # Better scores get lower ranks.
        order = np.unique([-model.get_score(i) for i in ids.values()], return_inverse=True)[1]
        rank = dict(zip(ids.values(), order.tolist(), strict=True))
        self.merges = {(ids[n[:k]], ids[n[k:]]): (rank[i], i) for n, i in ids.items()
                       for k in range(1, len(n)) if n[:k] in ids and n[k:] in ids}
        self._tables = list(self._hashed())

    def _hashed(self, bits: int = 20) -> Iterable[tuple[np.ndarray, ...]]:
        """The merges in tables that are looked up without probing; what collides goes to the next table.

        Free slots lead to the last merge of a table, which no pair has.
        """
        pairs = np.array([(a << 32 | b, r, i) for (a, b), (r, i) in self.merges.items()], np.int64).reshape(-1, 3)
        turn = 0
        while len(pairs):
            slot = self._slot(pairs[:, 0], turn, bits)
            kept = np.unique(slot, return_index=True)[1]
            table = np.full(1 << bits, -1, np.int32)
            table[slot[kept]] = np.arange(len(kept))
            yield table, *np.append(pairs[kept], [[-1, NEVER, 0]], axis=0).T.copy()
            pairs, turn = np.delete(pairs, kept, axis=0), turn + 1

    @staticmethod
    def _slot(key: np.ndarray, turn: int, bits: int) -> np.ndarray:
        odd = np.uint64(0x9E3779B97F4A7C15 + 2 * turn * 0x632BE59BD9B4E019 & (1 << 64) - 1)
        return (key.astype(np.uint64) * odd >> np.uint64(64 - bits)).astype(np.int64)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece that each pair merges to; pairs that don't merge rank ``NEVER``."""
        key = left.astype(np.int64) << 32 | right
        rank, piece, open_ = np.full(len(key), NEVER), np.zeros(len(key), np.int64), np.arange(len(key))
        for turn, (table, keys, ranks, pieces) in enumerate(self._tables):
            at = table[self._slot(key, turn, 20)]
            hit = keys[at] == key
            rank[open_], piece[open_] = np.where(hit, ranks[at], NEVER), pieces[at]
            # Only a pair whose slot another one holds can be in the next table.
            rest = np.flatnonzero(~hit & (at >= 0))
            key, open_ = key[rest], open_[rest]
        return rank, piece

    def tokens(self, pieces: Iterable[int]) -> bytes:
        """Pieces as 32-bit token ids; characters without a piece are spelled in bytes."""
        out: list[int] = []
        for p in pieces:
            out += [p] if p < RAW else [self.first_byte + x for x in chr(p - RAW).encode()]
        return np.array(out, np.int32).tobytes()


@cache
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary in a SentencePiece file, loaded once per process."""
    return Vocabulary(path)


def _kept(key, turn: int, dropout: float):
    """How many merges go ahead before the next skip, after ``turn`` skips; works on numbers and arrays.

    Skipping each merge with the chance ``dropout`` makes these runs geometric.
    """
    low = (1 << 64) - 1
    x = key + (turn * 0x9E3779B97F4A7C15 & low) & low
    x = (x ^ x >> 30) * 0xBF58476D1CE4E5B9 & low
    x = (x ^ x >> 27) * 0x94D049BB133111EB & low
    with np.errstate(divide="ignore"):
        runs = np.log((((x ^ x >> 31) >> 12) + 0.5) * 2.0 ** -52) / np.log1p(-dropout)
    return np.minimum(runs, 1 << 40).astype(np.int64)


def merge_word(word: str, vocab: Vocabulary, dropout: float, key: int) -> list[int]:
    """Pieces of one word, in which spaces are written as ``MARK``.

    Candidate merges wait in an agenda, the best score and then the leftmost first.
    A skipped candidate never comes back, but a merge beside it can offer a longer
    piece.
    """
    parts = vocab.of_char[[ord(c) for c in word]].tolist()
    before, after, agenda = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1)), []
    skips, left_to_keep = 0, _kept(key, 0, dropout)

    def offer(a: int, b: int) -> None:
        if a >= 0 and b < len(parts) and (found := vocab.merges.get((parts[a], parts[b]))):
            heapq.heappush(agenda, (found[0], a, b, parts[a], parts[b], found[1]))

    for k in range(len(parts) - 1):
        offer(k, k + 1)
    while agenda:
        _, a, b, left, right, piece = heapq.heappop(agenda)
        if parts[a] != left or parts[b] != right or after[a] != b:
            continue
        if not left_to_keep:
            skips += 1
            left_to_keep = _kept(key, skips, dropout)
            continue
        left_to_keep -= 1
        parts[a], parts[b], after[a] = piece, -1, after[b]
        if after[b] < len(parts):
            before[after[b]] = a
        offer(before[a], a)
        offer(a, after[a])
    return [p for p in parts if p >= 0]


def merge_words(words: list[str], vocab: Vocabulary,
                skipped: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The same merges as in ``merge_word`` for many words, a merge in each per step.

    The bits of ``skipped`` say which of a word's merges, in their order, are skipped.  Gives
    positions of words, their pieces in rows, and how many merges came up (skipped ones
    too), for all words that end up with equally many pieces.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    # A row per word, which ends with at least one ``NO_PIECE``; this also parts it from the next row's word.
    width = lengths.max() + 1
    rows = np.full((len(words), width), NO_PIECE, np.int32)
    rows[np.arange(width) < lengths[:, None]] = vocab.of_char[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
    parts = rows.reshape(-1)
    after = np.arange(1, len(parts) + 1)
    before = after - 2
    ranks, pieces = vocab.look_up(parts, np.append(parts[1:], NO_PIECE))
    word, turn = np.arange(len(words)), np.zeros(len(words), np.uint64)
    while len(word):
        best = word * width + ranks.reshape(-1, width)[word].argmin(axis=1)
        more = ranks[best] < NEVER
        word, best = word[more], best[more]
        skip = (skipped[word] >> turn[word] & 1).astype(bool)
        turn[word] += 1
        ranks[best[skip]] = NEVER
        best = best[~skip]
        gone = after[best]
        end = after[gone]
        parts[best], parts[gone], ranks[gone] = pieces[best], NO_PIECE, NEVER
        after[best], before[end] = end, best
        left, right = np.append(before[best], best), np.append(best, end)
        ranks[left], pieces[left] = vocab.look_up(parts[left], parts[right])
    left_over = rows != NO_PIECE
    sizes = left_over.sum(axis=1)
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        yield at, rows[at][left_over[at]].reshape(-1, size), turn[at]


class Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class Cuts:
    """Short words with the merges that were skipped in them, and the tokens this led to.

    The tokens follow from the word and its skipped merges alone, so they are worked out
    once for all places where the same merges are skipped.  The skips themselves are
    drawn anew at every place.  A cut leads on to those with one more skip.
    """

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        self.clear()

    def clear(self) -> None:
        """Forget all words and cuts."""
        self.numbers, self.words = Numbers(), []
        self.uncut = np.empty(0, np.int64)  # per word, its cut without skips; -1 for words merged one by one
        self.next = np.empty(0, np.int32)  # per cut and further merge, the cut that skips it too; -1 if not yet known
        self.tokens = np.empty(0, np.int32)
        # Per cut: word, skipped merges, merges that came up, where its part of ``next`` would begin for
        # merge 0, and its tokens' start and number.
        self.word, self.turns, self.next_at, self.start, self.size = (np.empty(0, np.int64) for _ in range(5))
        self.skipped = np.empty(0, np.uint64)

    def _add(self, word: np.ndarray, skipped: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Work out new cuts, whose last skip is just before merge ``after``; returns their numbers."""
        turns, start, size = (np.zeros(len(word), np.int64) for _ in range(3))
        tokens, end = [self.tokens], len(self.tokens)
        texts = [self.words[w].replace(" ", MARK) for w in word.tolist()]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        by_length = np.argsort(lengths, kind="stable")
        for group in (by_length[k:k + TOGETHER] for k in range(0, len(word), TOGETHER)):
            for places, rows, came in merge_words([texts[k] for k in group.tolist()], self.vocab, skipped[group]):
                at, spelled = group[places], (rows >= RAW).any(axis=1)
                turns[at] = came
                start[at], size[at] = end + np.arange(len(at)) * rows.shape[1], rows.shape[1]
                tokens.append(rows.astype(np.int32).ravel())
                end += rows.size
                for k in np.flatnonzero(spelled).tolist():
                    tokens.append(np.frombuffer(self.vocab.tokens(rows[k].tolist()), np.int32))
                    start[at[k]], size[at[k]] = end, len(tokens[-1])
                    end += len(tokens[-1])
        further = turns - after
        next_at = len(self.next) + np.cumsum(further) - further - after
        found = np.arange(len(self.word), len(self.word) + len(word))
        self.next = np.append(self.next, np.full(further.sum(), -1, np.int32))
        self.tokens = np.concatenate(tokens)
        for name, new in (("word", word), ("turns", turns), ("next_at", next_at), ("start", start), ("size", size),
                          ("skipped", skipped)):
            setattr(self, name, np.append(getattr(self, name), new))
        return found

    def _number_new_words(self) -> None:
        old = len(self.words)
        self.words += list(islice(self.numbers, old, None))
        short = np.array([len(w) <= SHORT and MARK not in w for w in self.words[old:]], bool)
        uncut, word = np.full(len(short), -1), old + np.flatnonzero(short)
        uncut[short] = self._add(word, np.zeros(len(word), np.uint64), np.zeros(len(word), np.int64))
        self.uncut = np.append(self.uncut, uncut)

    def find(self, words: np.ndarray, keys: np.ndarray, dropout: float) -> np.ndarray:
        """The cut of each numbered word, with skips drawn by its own key; -1 for words merged one by one."""
        self._number_new_words()
        cut, skip, turn = self.uncut[words], _kept(keys, 0, dropout), 0
        open_ = np.flatnonzero(cut >= 0)
        while len(open_ := open_[skip[open_] < self.turns[cut[open_]]]):
            old, merge = cut[open_], skip[open_]
            at = self.next_at[old] + merge
            missing = np.flatnonzero(self.next[at] < 0)
            if len(missing):
                places, one = np.unique(at[missing], return_index=True)
                old, merge = old[missing[one]], merge[missing[one]]
                new = self._add(self.word[old], self.skipped[old] | np.uint64(1) << merge.astype(np.uint64), merge + 1)
                self.next[places] = new
            cut[open_] = self.next[at]
            turn += 1
            skip[open_] += 1 + _kept(keys[open_], turn, dropout)
        return cut


def encode_word(word: str, vocab: Vocabulary, dropout: float, key: int) -> bytes:
    """Token ids of one word, as bytes.  A ``MARK`` in the text itself is spelled in bytes,
    so that decoding can tell it from a space."""
    mark = vocab.tokens(vocab.first_byte + x for x in MARK_BYTES)
    return mark.join(vocab.tokens(merge_word(run.replace(" ", MARK), vocab, dropout, key + k)) if run else b""
                     for k, run in enumerate(word.split(MARK)))


def encode(texts: list[str | None], keys: list[int], vocab: Vocabulary, dropout: float,
           cuts: Cuts | None = None) -> list[np.ndarray | None]:
    """Token ids of each text; ``cuts`` keeps merged words between calls.  Null stays null, an empty text has none.

    A text's key and the place of a word in it decide which merges are skipped.  A space is
    put before each text, as the models expect.
    """
    cuts = cuts or Cuts(vocab)
    out: list = [None] * len(texts)
    waiting: list[tuple[int, np.ndarray]] = []
    parts = 0

    def finish() -> None:
        words = np.concatenate([w for _, w in waiting])
        draws = np.concatenate([np.arange(len(w), dtype=np.uint64) * 0xD1342543DE82EF95
                                + np.uint64(keys[k] & (1 << 64) - 1) for k, w in waiting])
        cut = cuts.find(words, draws, dropout)
        start, size, tokens = np.append(cuts.start, 0)[cut], np.append(cuts.size, 0)[cut], [cuts.tokens]
        end = len(cuts.tokens)
        for k in np.flatnonzero(cut < 0).tolist():
            tokens.append(np.frombuffer(encode_word(cuts.words[words[k]], vocab, dropout, int(draws[k])), np.int32))
            start[k], size[k] = end, len(tokens[-1])
            end += len(tokens[-1])
        ends = np.cumsum(size)
        ids = np.concatenate(tokens)[np.repeat(start - ends + size, size) + np.arange(size.sum())]
        last = np.append(0, ends)[np.cumsum([len(w) for _, w in waiting])]
        for (k, _), found in zip(waiting, np.split(ids, last[:-1]), strict=True):
            out[k] = found
        waiting.clear()
        if len(cuts.word) > KEPT_CUTS:
            cuts.clear()

    for k, text in enumerate(texts):
        if text is None:
            continue
        words = vocab.parts.findall(" " + text) if text else []
        waiting.append((k, np.fromiter(map(cuts.numbers.__getitem__, words), np.int64, len(words))))
        parts += len(words)
        if parts > WAITING_PARTS:  # enough to merge many words at once, and little memory
            finish()
            parts = 0
    if waiting:
        finish()
    return out


def decode(ids: Iterable[int], vocab: Vocabulary) -> str:
    """The text that the ids were made from."""
    return b"".join(map(vocab.spelled.__getitem__, ids))[1:].decode()


def decoded(tokens: Column, model: str) -> Column:
    """The text of an array of token ids; null stays null."""
    @F.pandas_udf("string")
    def texts(rows: pd.Series) -> pd.Series:
        vocab = vocabulary(model)
        return pd.Series([None if r is None else decode(r, vocab) for r in rows], dtype=object)

    return texts(tokens)


def tokenize(docs: DataFrame, model: str, dropout: float = 0.1, seed: int = 0,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the text replaced by ``tokens`` and ``lossless``, whether they decode to it.

    Both are null for a null text, and replace columns of those names.  The skips are drawn
    for every word of every document on its own, by the document's id; rows that repeat an
    id and text are cut alike.  Tasks hand their tokens on every ``ROWS`` documents, so
    they need little memory.
    """
    columns = [c for c in docs.columns if c != text_col]
    ready = packed(docs).select(F.struct(*[F.col(f"doc.`{c}`") for c in columns]).alias("doc"),
                                F.col(f"doc.`{text_col}`").alias("text"),
                                F.xxhash64(F.lit(seed), f"doc.`{id_col}`").alias("key"))

    def encoding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(model)
        cuts = Cuts(vocab)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                texts = part.column("text").to_pylist()
                found = encode(texts, part.column("key").to_pylist(), vocab, dropout, cuts)
                same = [None if ids is None else decode(ids.tolist(), vocab) == text
                        for ids, text in zip(found, texts, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), pa.array(found, pa.list_(pa.int32())), pa.array(same, pa.bool_())],
                    names=["doc", "tokens", "lossless"])
                del part, texts, found, same
                hand_back_memory()

    schema = (StructType().add(ready.schema["doc"]).add("tokens", ArrayType(IntegerType())).add("lossless", BooleanType()))
    return unpacked(ready.mapInArrow(encoding, schema), columns, "tokens", "lossless")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def tokenize_job(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Tokens of every document, with a check that they decode to its text.

    ``model`` is a SentencePiece file that every executor can read.  By default it is
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return tokenize(docs, model or default_model()).withColumn("n_tokens", F.size("tokens"))
