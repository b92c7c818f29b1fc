"""Tables that grow by batches, as plain Parquet partitioned by batch and hash bucket.

A batch only adds its own rows. A row's bucket is a hash of its key, so looking up
the rows of a few keys reads a few buckets of the table, however large it is. What the
table says now is one aggregation over its rows: for reviews, the latest arrival of each
(:func:`revlens.operators.feed.merged_reviews`).

Writing a batch again replaces what it wrote before, and rows that are stored twice
count once in that aggregation, so a job that stopped half way can simply run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.session import folder_exists

# Session setting: the buckets of a table. A table must be read with the number that it was
# written with; take as many as keep a bucket of the largest batch above some megabytes.
BUCKETS_KEY, BUCKETS = "spark.revlens.buckets", "16"


def bucket_of(spark: SparkSession, key: Column | str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(int(spark.conf.get(BUCKETS_KEY, BUCKETS)))).cast("int")


def write_batch(rows: DataFrame, table: str, key: str, batch: Column, mode: str = "overwrite") -> None:
    """Store rows under their ``batch``, a string; ``overwrite`` replaces these batches only."""
    placed = rows.withColumns({"batch": batch, "bucket": bucket_of(rows.sparkSession, key)})
    writer = placed.repartition("batch", "bucket").write.mode(mode).partitionBy("batch", "bucket")
    writer.option("partitionOverwriteMode", "dynamic").parquet(table)


def read(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame | None:
    """All rows with their ``batch`` and ``bucket``, or None before the first batch."""
    if not folder_exists(spark, table):
        return None
    places = [T.StructField("batch", T.StringType()), T.StructField("bucket", T.IntegerType())]
    return spark.read.schema(T.StructType([*schema.fields, *places])).parquet(table)


def lookup(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """The stored rows of the given keys, a table of one column; other buckets are not read."""
    (key,) = keys.columns
    buckets = [row[0] for row in keys.select(bucket_of(keys.sparkSession, key)).distinct().collect()]
    return stored.where(F.col("bucket").isin(buckets)).join(keys.distinct(), key, "left_semi")
