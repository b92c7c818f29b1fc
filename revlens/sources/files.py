"""CSV and text files in and out.

CSV follows RFC 4180: fields holding a comma, quote or line break are
quoted and inner quotes doubled. A NULL is written as an empty unquoted
field and an empty string as ``""``, so the two survive a round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CSV_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark's CSV reader turns both an empty unquoted field and ``""`` into the
# null value. Reading ``""`` as this marker first, then as '', keeps an
# empty string apart from NULL.
_EMPTY_MARK = "\u0001\u0002"

_CSV_READ = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "emptyValue": _EMPTY_MARK,
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False, order=None) -> str:
    """Write ``df`` as CSV with a header to ``path``, replacing what is there.

    ``single_file`` first gathers the rows into one partition, which puts
    the whole output through one task; use it only for small results.
    ``order`` sorts the output (within the single file, or across part
    files in part order).
    """
    out = df
    if single_file:
        out = out.coalesce(1)
        if order is not None:
            out = out.sortWithinPartitions(*order)
    elif order is not None:
        out = out.orderBy(*order)
    out.write.mode("overwrite").options(**_CSV_WRITE).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV with a header and a declared schema; quoted fields may span lines.

    An empty unquoted field is NULL and ``""`` is the empty string.
    """
    df = spark.read.options(**_CSV_READ).schema(schema).csv(path)
    return df.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def write_lines(lines: DataFrame, path: str, ordered_by=None) -> str:
    """Write a one-column DataFrame of strings as text files, replacing ``path``.

    With ``ordered_by`` the rows are globally sorted first, so reading the
    part files in name order gives the lines in that order.
    """
    out = lines
    if ordered_by is not None:
        out = out.orderBy(*ordered_by)
    out.select(F.col(out.columns[0]).alias("value")).write.mode("overwrite").text(path)
    return path


def read_lines_back(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path``, as ``line``."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))


def delimited_line(cols, sep: str = ",", null: str = "\\N"):
    """Fields joined by ``sep``; integers in plain decimal, NULL written as ``null``."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit(null)) for c in cols])
