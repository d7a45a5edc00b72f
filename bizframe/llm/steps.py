"""Small helpers that several corpus operators share."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizframe.session import shared_dir

# The six ASCII white-space characters that separate words; ``bytes.split()`` uses the same set.
SPACES = " \t\n\x0b\f\r"
SPACE_CLASS = r"\x20\x09-\x0D"


def hand_back_memory() -> None:
    """Return freed memory to the system.  Python workers outlive their tasks and would
    hold on to it, while the next stage needs it elsewhere on the machine."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def packed(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` in one column ``doc``, so that helper columns beside it can't clash with them."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))


def unpacked(docs: DataFrame, columns: list[str], *more: str) -> DataFrame:
    """The named columns out of ``doc``, followed by ``more`` columns, which replace any of the same name."""
    return docs.select(*[F.col(f"doc.`{c}`") for c in columns if c not in more], *more)


def settled(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that later steps read
    the same rows without computing them again and survive lost executors."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
