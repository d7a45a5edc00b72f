"""Text cleaning expressions (all JVM-side Column expressions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of letters/digits, or a run of anything else.
_RUNS = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"
_ALNUM = r"^[\p{L}\p{N}]"


def initcap_runs(s: Column) -> Column:
    """Capitalise every run of letters and digits: first character upper case,
    the rest lower case, so ``dr. anna-maria o'varra`` gives ``Dr. Anna-Maria O'Varra``.

    Spark's ``initcap`` only starts words after whitespace, so the string is
    cut into alternating runs, the alphanumeric runs are capitalised and the
    pieces joined again.
    """
    runs = F.regexp_extract_all(s, F.lit(_RUNS), 0)
    return F.when(s.isNull(), F.lit(None)).otherwise(F.array_join(
        F.transform(runs, lambda r: F.when(r.rlike(_ALNUM), F.initcap(r)).otherwise(r)), ""))


def digits_only(s: Column) -> Column:
    """``s`` with every non-digit character removed."""
    return F.regexp_replace(s, r"[^0-9]", "")


def first_token(s: Column, sep: str = " ") -> Column:
    return F.split_part(s, F.lit(sep), F.lit(1))


def last_token(s: Column, sep: str = " ") -> Column:
    return F.split_part(s, F.lit(sep), F.lit(-1))
