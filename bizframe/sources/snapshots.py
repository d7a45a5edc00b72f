"""Stored tables that change only as a whole: replaced, appended to, or both at once.

Parquet folders can't be updated in place.  A store is a folder that holds data
folders and a manifest.  Each version in the manifest lists every table with the
folders that make it up: an append adds one folder to the list, a refresh starts a
new list.  A version is recorded after its data are written and checked, so
readers never see a failed or half-written change, and tables read from one
version fit together.  Earlier versions stay readable.

One job at a time may write to a store.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

MANIFEST = "_manifest"
MANIFEST_SCHEMA = "version string, table_name string, paths array<string>, row_count long"


class KeyCheckFailed(RuntimeError):
    """Raised when a snapshot breaks one of its key rules; nothing is published."""


TableSpec = DataFrame | Callable[[Mapping[str, DataFrame]], DataFrame]


def _manifest(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root.rstrip('/')}/{MANIFEST}")


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Name of the newest version under ``root``, None when nothing is published yet."""
    try:
        return _manifest(spark, root).agg(F.max("version")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _tables(spark: SparkSession, root: str, version: str | None) -> dict[str, Row]:
    """The manifest's rows of one version, one per table."""
    if version is None:
        return {}
    return {r["table_name"]: r for r in _manifest(spark, root).where(F.col("version") == version).collect()}


def _record(spark: SparkSession, root: str, version: str, before: Mapping[str, Row],
            paths: Mapping[str, list[str]], counts: Mapping[str, int]) -> DataFrame:
    rows = [(version, name, r["paths"], r["row_count"]) for name, r in before.items() if name not in paths]
    rows += [(version, name, paths[name], counts[name]) for name in paths]
    # A single file, which appears under the manifest as a whole or not at all.
    (spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1)
     .write.mode("append").parquet(f"{root.rstrip('/')}/{MANIFEST}"))
    return (_manifest(spark, root).where((F.col("version") == version) & F.col("table_name").isin(list(paths)))
            .select("table_name", "row_count"))


def _next_version(latest: str | None) -> str:
    number = int(latest.split("-")[0]) + 1 if latest else 1
    return f"{number:012d}-{uuid.uuid4().hex[:12]}"


def _row_counts(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    counts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), "n") for name, df in tables.items()]
    return {r["name"]: r["n"] for r in reduce(DataFrame.unionByName, counts).collect()}


def _shaped_like(rows: DataFrame, table: DataFrame) -> DataFrame:
    """``rows`` with the columns and types of ``table``; columns that they lack are NULL."""
    if unknown := set(rows.columns) - set(table.columns):
        raise ValueError(f"the table has no columns {sorted(unknown)}")
    return rows.select([(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                        for f in table.schema])


def adopt_tables(spark: SparkSession, root: str, paths: Mapping[str, str]) -> DataFrame:
    """Publish existing Parquet tables as part of the store without copying them.

    Later appends go to folders of the store; the adopted files are only read.
    """
    latest = latest_version(spark, root)
    counts = _row_counts({name: spark.read.parquet(path) for name, path in paths.items()})
    return _record(spark, root, _next_version(latest), _tables(spark, root, latest),
                   {name: [path] for name, path in paths.items()}, counts)


def publish_snapshot(spark: SparkSession, root: str, tables: Mapping[str, TableSpec],
                     checks: Callable[[Mapping[str, DataFrame]], Mapping[str, DataFrame]] | None = None,
                     appends: Mapping[str, TableSpec] | None = None, adopt: Mapping[str, str] | None = None,
                     partition_by: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``tables`` and the new rows in ``appends`` as one version, published if it passes ``checks``.

    ``tables`` replace the tables of their names; ``appends`` add rows to theirs,
    or begin them.  All other tables of the store stay as they are.  A table may be
    given as a function of the tables written before it (read back from the
    store), so a fact table can be built from its stored dimensions instead of
    recomputing them; such tables come after all others.  ``adopt`` names existing Parquet tables that ``appends`` go on
    from where the store has none yet; they are listed, not copied.  ``partition_by`` names
    the column by whose values a table gets one folder each.

    ``checks`` receives the changed tables (read back whole, so nothing is computed
    twice) and returns named DataFrames of violations; any violation aborts
    the publish with :class:`KeyCheckFailed`.  Returns the changed tables:
    table_name, row_count.
    """
    latest, appends = latest_version(spark, root), appends or {}
    before, version = _tables(spark, root, latest), _next_version(latest)
    written: dict[str, DataFrame] = {}
    paths: dict[str, list[str]] = {}
    for name, spec in sorted([*tables.items(), *appends.items()], key=lambda entry: callable(entry[1])):
        df = spec(dict(written)) if callable(spec) else spec
        stored = list(before[name]["paths"]) if name in before else [adopt[name]] if adopt and name in adopt else []
        earlier = stored if name in appends else []
        if earlier:
            df = _shaped_like(df, spark.read.parquet(*earlier))
        path = f"{root.rstrip('/')}/{version}/{name}"
        writer = df.write.mode("errorifexists")
        if partition_by and name in partition_by:
            writer = writer.partitionBy(partition_by[name])
        writer.parquet(path)
        paths[name] = [*earlier, path]
        written[name] = spark.read.parquet(*paths[name])
    if checks is not None:
        probes = [violations.limit(1).select(F.lit(rule).alias("rule"))
                  for rule, violations in checks(written).items()]
        if probes:
            # All rules are probed in one job; only the names of broken rules come back.
            failed = [r["rule"] for r in reduce(DataFrame.unionByName, probes).collect()]
            if failed:
                raise KeyCheckFailed(f"version {version} not published; broken rules: {', '.join(failed)}")
    return _record(spark, root, version, before, paths, _row_counts(written))


def _paths(spark: SparkSession, root: str, name: str, version: str | None) -> list[str]:
    tables = _tables(spark, root, version or latest_version(spark, root))
    if name not in tables:
        raise FileNotFoundError(f"no published table {name!r} under {root}")
    return tables[name]["paths"]


def read_published(spark: SparkSession, root: str, name: str, version: str | None = None) -> DataFrame:
    """Table ``name`` as of ``version``, by default the latest.

    To read several tables that fit together while others write, ask for
    ``latest_version`` once and pass it to every read.
    """
    return spark.read.parquet(*_paths(spark, root, name, version))


def read_added(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The rows that the last change of table ``name`` wrote."""
    return spark.read.parquet(_paths(spark, root, name, None)[-1])


def refresh(df: DataFrame, root: str, name: str) -> DataFrame:
    """Store ``df`` as the new content of table ``name`` and read it back.

    Until it is complete, and if it fails, readers keep the content before.
    """
    publish_snapshot(df.sparkSession, root, {name: df})
    return read_published(df.sparkSession, root, name)
