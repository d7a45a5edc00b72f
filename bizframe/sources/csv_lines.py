"""Typed parsing of CSV exports, from files or from a table of raw text lines.

Quoting follows RFC 4180: fields are split on commas outside double quotes,
a quoted field loses its quotes and ``""`` inside it becomes ``"``.  Only the
*unquoted* NULL token means NULL, so a quoted ``"null"`` stays text.  Every
value is cast under ANSI rules, so a line with the wrong field count or a
value that does not convert fails the whole job instead of loading as NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# A comma followed by an even number of quotes up to the end of the line.  The possessive
# repeats never go back, so a line may hold any number of quotes.
_OUTSIDE_QUOTES_COMMA = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'


def _unquote(raw: Column, null_token: str) -> Column:
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    inner = F.regexp_replace(raw.substr(F.lit(2), F.length(raw) - 2), '""', '"')
    return F.when(raw == null_token, F.lit(None)).when(quoted, inner).otherwise(raw)


def _typed(text: Column, data_type: str, date_format: str) -> Column:
    if data_type == "date":
        return F.to_date(text, date_format)
    if data_type == "string":
        return text
    return text.cast(data_type)


def parse_csv_lines(lines: DataFrame, columns: Sequence[tuple[str, str]], line_col: str = "line",
                    keep: Sequence[str] = (), null_token: str = "null",
                    date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Parse a column of CSV text lines into typed columns.

    ``columns`` lists (name, Spark type) in field order; ``keep`` names input
    columns carried along (such as a line id).  The field-count check is part
    of every output value, so it cannot be pruned away by a projection.
    """
    n = len(columns)
    fields = F.split(F.col(line_col), _OUTSIDE_QUOTES_COMMA, -1)
    checked = F.when(F.size(fields) == n, fields).otherwise(
        F.raise_error(F.concat(F.lit(f"CSV line does not have {n} fields: "), F.col(line_col))))
    staged = lines.select(*keep, checked.alias("__fields"))
    out = [_typed(_unquote(F.get(F.col("__fields"), i), null_token), t, date_format).alias(name)
           for i, (name, t) in enumerate(columns)]
    return staged.select(*keep, *out)


def read_csv_files(spark: SparkSession, path: str, schema: StructType, null_token: str = "null"
                   ) -> DataFrame:
    """Read CSV files with a header and a declared schema; any malformed line fails the read.

    Spark's reader also turns empty and quoted ``"null"`` fields into NULL;
    use :func:`parse_csv_lines` where only the unquoted token may be NULL.
    """
    return (spark.read.schema(schema).option("header", True).option("nullValue", null_token)
            .option("quote", '"').option("escape", '"').option("mode", "FAILFAST")
            .option("enforceSchema", False).csv(path))
