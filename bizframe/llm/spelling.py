"""Spelling variants: words one letter apart, found by composing finite-state machines.

The vocabulary's minimal acceptor is composed with a transducer that makes exactly one
edit, and with the acceptor again.  A path through the result spells a pair of near
words: both copies of the acceptor read the same letters up to the edit, so they share
a state there, and must accept the same ending after it.  Letters before and after the
edit are equal in both words.  That splits the work: a partition holds the words that
share the letters outside some range of edit positions, and begins in the state that
those letters lead to.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizframe.llm.steps import settled

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PART = ["short", "low", "high", "head", "tail"]


class Acceptor:
    """The minimal acceptor of sorted, distinct words.

    ``states`` has (accepts, {letter: next state}) and ``sizes`` the number of endings
    accepted from each state.
    """

    def __init__(self, words: Iterable[str]):
        self.states: list[tuple[bool, dict[str, int]]] = []
        self.sizes: list[int] = []
        self._known: dict[tuple, int] = {}
        open_: list[list] = [[False, {}]]
        letters: list[str] = []
        for word in words:
            shared = next((k for k, (a, b) in enumerate(zip(letters, word, strict=False)) if a != b),
                          min(len(letters), len(word)))
            self._settle(open_, letters, shared)
            for letter in word[shared:]:
                letters.append(letter)
                open_.append([False, {}])
            open_[-1][0] = True
        self._settle(open_, letters, 0)
        self.start = self._state(*open_[0])

    def _state(self, accepts: bool, arcs: dict[str, int]) -> int:
        """The one state with this behaviour, new or known."""
        state = self._known.setdefault((accepts, tuple(arcs.items())), len(self.states))
        if state == len(self.states):
            self.states.append((accepts, arcs))
            self.sizes.append(accepts + sum(self.sizes[s] for s in arcs.values()))
        return state

    def _settle(self, open_: list[list], letters: list[str], depth: int) -> None:
        """No later word goes on from states deeper than ``depth``, so they are final."""
        while len(letters) > depth:
            state = self._state(*open_.pop())
            open_[-1][1][letters.pop()] = state

    def common(self, a: int, b: int, not_first: str | None = None) -> Iterator[str]:
        """The endings that both states accept, without those that begin with ``not_first``."""
        stack = [(a, b, "")]
        while stack:
            a, b, text = stack.pop()
            (a_accepts, a_arcs), (b_accepts, b_arcs) = self.states[a], self.states[b]
            if a_accepts and b_accepts:
                yield text
            for letter in a_arcs.keys() & b_arcs.keys():
                if text or letter != not_first:
                    stack.append((a_arcs[letter], b_arcs[letter], text + letter))


def one_edit_apart(words: Iterable[str], before: int) -> Iterator[tuple[str, str]]:
    """Each pair of sorted, distinct ``words`` that one edit turns into each other, once.

    Pairs count whose first difference lies at a position below ``before``.  The edit is
    made at the first difference: a letter is replaced by another, or stands before
    one that it isn't equal to.
    """
    machine = Acceptor(words)
    stack = [(machine.start, "")]
    while stack:
        state, read = stack.pop()
        if machine.sizes[state] < 2 or len(read) >= before:
            continue
        arcs = list(machine.states[state][1].items())
        for k, (letter, after) in enumerate(arcs):
            for ending in machine.common(state, after, not_first=letter):
                yield read + ending, read + letter + ending
            for other, after_other in arcs[:k]:
                for ending in machine.common(after, after_other):
                    yield read + letter + ending, read + other + ending
            stack.append((after, read + letter))


def _near_in_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Read rows sorted by part; per part, hand on each word's number of near words and the best of them."""
    def compared(part: tuple, counts: dict[str, int]) -> list[tuple]:
        short, low, high, head, tail = part
        found: dict[str, list] = {}
        for a, b in one_edit_apart(counts, high - low):
            if len(a) == len(b) != short - len(head) - len(tail):
                continue  # two of the longer words, which meet in a part of their own length
            for word, near in ((a, b), (b, a)):
                best = (-counts[near], head + near + tail)
                known = found.setdefault(word, [0, best])
                known[0] += 1
                known[1] = min(known[1], best)
        return [(head + w + tail, n, -best[0], best[1]) for w, (n, best) in found.items()]

    part, counts, rows = None, {}, []
    for batch in batches:
        for *key, word, n in batch[[*PART, "word", "n"]].itertuples(index=False, name=None):
            if key != part:
                if len(counts) > 1:
                    rows += compared(part, counts)
                part, counts = key, {}
            counts[word[len(key[3]):len(word) - len(key[4])]] = n
        if rows:
            yield pd.DataFrame(rows, columns=["word", "n_near", "near_n", "near"])
            rows = []
    if len(counts) > 1:
        yield pd.DataFrame(compared(part, counts), columns=["word", "n_near", "near_n", "near"])


def _in_parts(words: DataFrame, most: int) -> DataFrame:
    """Deal each word to the parts in which it can meet near words.

    A part is for pairs whose shorter word has ``short`` letters and whose first
    difference lies from position ``low`` to below ``high``; it holds words that share the
    letters outside (``head`` and ``tail``).  Parts of more than ``most`` words are
    split by that position, down to a single one, where a part holds no more words
    than there are letters.
    """
    def parts(low: F.Column, high: F.Column) -> F.Column:
        rest = F.greatest(F.col("short") - high, F.lit(0))
        return F.struct(low.cast("int").alias("low"), high.cast("int").alias("high"),
                        F.expr("word").substr(F.lit(1), low.cast("int")).alias("head"),
                        F.expr("word").substr(F.length("word") - rest + 1, rest.cast("int")).alias("tail"))

    short, half = F.col("short"), F.floor(F.col("short") / 2)
    dealt = (words.withColumn("short", F.explode(F.array(F.length("word"), F.length("word") - 1)))
             .withColumn("part", F.explode(F.array(parts(F.lit(0), half), parts(half, short + 1))))
             .select("short", "part.*", "word", "n"))
    while True:
        dealt = settled(dealt)
        large = settled(dealt.where("high - low > 1").groupBy(*PART).agg(F.count(F.lit(1)).alias("rows"))
                        .where(F.col("rows") > most))
        if not large.limit(1).count():
            return dealt
        middle = F.floor((F.col("low") + F.col("high")) / 2)
        finer = F.array(parts(F.col("low"), middle), parts(middle, F.col("high")))
        same = F.array(F.struct("low", "high", "head", "tail"))
        dealt = (dealt.join(large, PART, "left")
                 .select("short", F.explode(F.when(F.col("rows").isNull(), same).otherwise(finer)).alias("part"), "word", "n")
                 .select("short", "part.*", "word", "n"))


def _followed(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the links from ``word`` to ``form`` end.

    Every step jumps twice as far as the one before.  Links lead to words at least
    twice as common, so there are no circles and few steps.
    """
    links = settled(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = settled(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        links = further.select("word", "root")
        if not further.where("next IS NOT NULL").limit(1).count():
            return links


def word_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per run of letters in each text: the id and ``word``, with A-Z lower-cased; null has none."""
    return docs.select(id_col, F.explode(F.regexp_extract_all(text_col, F.lit(LETTERS), F.lit(0))).alias("word")).withColumn(
        "word", F.translate("word", UPPER, LOWER))


def spelling_variants(runs: DataFrame, min_letters: int = 5, min_count: int = 3, ratio: int = 2,
                      most: int = 20_000) -> DataFrame:
    """One row per word of ``runs`` that is long and frequent enough, with the form it varies.

    Words are near if they differ by one inserted, deleted or replaced character.
    ``form`` is the most frequent near word (ties: the first in code-point order), if
    it occurs at least ``ratio`` times as often; ``root`` is where forms lead in the end,
    the word itself if it has none.  ``n``, ``n_near`` and ``form_n`` count occurrences, near words
    and occurrences of the form.  Null and repeated rows are fine: nulls don't count,
    repeats are occurrences.  ``ratio`` must be above 1, so that forms end.
    """
    words = settled(runs.where(F.length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                    .where(F.col("n") >= min_count))
    near = (_in_parts(words, most).repartition(*PART).sortWithinPartitions(*PART, "word")
            .mapInPandas(_near_in_parts, "word string, n_near long, near_n long, near string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    near_n = -F.col("best.less")
    linked = near_n >= ratio * F.col("n")
    found = settled(words.join(near, "word", "left").select(
        "word", F.when(linked, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(linked, near_n).alias("form_n")))
    roots = _followed(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
