"""Allowing and blocking URLs by many pattern rules, few of which run per URL.

Each rule names literal tokens that every matching URL contains.  A rule is
indexed under the one of them that is rarest among the URLs at hand, so a URL's
tokens fetch the few rules worth running, and only those run their pattern.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizframe.llm.steps import packed, unpacked
from bizframe.sources.tables import read_table

TOKEN = r"[0-9A-Za-z]+"


class Rule(NamedTuple):
    """``pattern`` is searched in host plus path.  Of all rules that match, the
    greatest ``rank`` decides, then the first in the list."""
    name: str
    pattern: str
    verdict: str
    tokens: tuple[str, ...]
    rank: int = 0


def prefix_rule(verdict: str, host: str, path: str) -> Rule:
    """A rule for a host with its subdomains and a path prefix; the longest such rule wins.

    The path's last token is left out of the index unless the prefix closes it.
    """
    closed = path if not path or not path[-1].isalnum() else path[:len(path) - len(re.search(r"[0-9A-Za-z]*$", path)[0])]
    return Rule(host + path, rf"\A(?:[^/]*\.)?{re.escape(host)}(?=\Z|/){re.escape(path)}", verdict,
                tuple(re.findall(TOKEN, host + closed)), 1 + len(host + path))


def word_rule(word: str) -> Rule:
    """Block hosts with a label part equal to ``word``, such as ``casino`` in ``casino-win.example``."""
    return Rule(word, rf"\A(?:[^/]*[^0-9A-Za-z/])?{re.escape(word)}(?![0-9A-Za-z])[^/]*(?:/|\Z)", "block", (word,))


# Sites and language sections that are always taken or always left out.
SITE_RULES = [
    prefix_rule("allow", "com", "/"),
    prefix_rule("block", "example.com", "/en/"),
    prefix_rule("allow", "www.example.com", "/en/"),
    prefix_rule("block", "net", "/es/"),
    prefix_rule("block", "net", "/fr/"),
]
# Words in host names that mark gambling, adult, drug and download spam.
SPAM_WORDS = ["adult", "bet", "bets", "casino", "crack", "escort", "gambling", "lottery", "pills", "poker", "porn",
              "sex", "slots", "torrent", "viagra", "warez", "xxx"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty when it is null or has no ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://(.*)\z", 1), F.lit(""))
    host = F.regexp_extract(rest, r"\A[^/?#]*", 0)
    low = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return low, F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)


def _by_rarest_token(urls: DataFrame, rules: Sequence[Rule]) -> dict[str, list[int]]:
    """Positions of the rules under their rarest token; counts cover every URL, for rule tokens only."""
    known = sorted({t for r in rules for t in r.tokens})
    tokens = F.array_distinct(F.regexp_extract_all(F.concat("host", "path"), F.lit(TOKEN), F.lit(0)))
    hits = F.array_intersect(tokens, F.array(*map(F.lit, known)).cast("array<string>"))
    seen = dict(urls.select(F.explode(hits).alias("t")).groupBy("t").count().collect())
    index = defaultdict(list)
    for k, rule in enumerate(rules):
        index[min(rule.tokens, key=lambda t: (seen.get(t, 0), t), default="")].append(k)
    return dict(index)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (the deciding rule's name or null) and ``verdict``.

    URLs that no rule matches, null and malformed ones among them, get
    ``default``.  A rule without tokens runs on every URL.  Columns of ``pages`` with
    those four names are replaced.  The rule list travels with the tasks, so it is
    bounded by what its caller can hold.
    """
    columns = pages.columns
    host, path = host_and_path(F.col(f"doc.`{url_col}`"))
    pages = packed(pages).withColumns({"host": host, "path": path})
    index = _by_rarest_token(pages, rules)
    rules = list(rules)
    compiled: dict[int, re.Pattern] = {}

    def decide(url: str) -> int:
        worth = {k for t in {"", *re.findall(TOKEN, url)} for k in index.get(t, ())}
        for k in sorted(worth, key=lambda k: (-rules[k].rank, k)):
            if k not in compiled:
                compiled[k] = re.compile(rules[k].pattern)
            if compiled[k].search(url):
                return k
        return -1

    @F.pandas_udf("int")
    def deciding(urls: pd.Series) -> pd.Series:
        return pd.Series([decide(u) for u in urls], dtype="int32")

    names = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict")) for r in rules])
    found = F.when(F.col("k") >= 0, names[F.col("k")])
    judged = (pages.withColumn("k", deciding(F.concat("host", "path")))
              .withColumns({"rule": found["rule"], "verdict": F.coalesce(found["verdict"], F.lit(default))}))
    return unpacked(judged, columns, "host", "path", "rule", "verdict")


def url_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, deciding site rule and verdict; spam words judge pages without a site rule."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    judged = judge_urls(pages, SITE_RULES + [word_rule(w) for w in SPAM_WORDS])
    sites = [r.name for r in SITE_RULES]
    return judged.select("page_id", "host", "path", F.when(F.col("rule").isin(sites), F.col("rule")).alias("rule"),
                         "verdict", F.when(~F.col("rule").isin(sites), F.col("rule")).alias("spam_word"))
