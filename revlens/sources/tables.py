"""Readers of the review tables stored as Parquet.

Each table sits in ``<folder>/<name>.parquet``. Readers select the declared
columns only, so Spark prunes everything else at the scan and pushes later
filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens import schema


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The raw review feed: ten review columns plus ``loaded_at``."""
    return spark.read.parquet(table_path(folder, "review_raw")).select(*schema.RAW_FEED_COLUMNS)


def read_prepared(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared reviews: eight columns, year and cleaned text."""
    return spark.read.parquet(table_path(folder, "review_prepared")).select(*schema.PREPARED_COLUMNS)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Physical lines of the raw review CSV export files."""
    return spark.read.parquet(table_path(folder, "review_lines")).select(
        "line_id", "file_name", "line_no", "line"
    )
