"""Queries and jobs that read CSV line tables or write files.

Jobs take their output locations as arguments. The query functions, which
take only a session and the table folder, write under a fresh folder in the
shared checkpoint location and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import schema
from revlens.functions.text import clean_text
from revlens.functions.values import epoch_to_year
from revlens.operators import affinity, appreciation, ranking
from revlens.session import scratch_path
from revlens.sources import csv_records
from revlens.sources.files import (
    delimited_line,
    read_csv,
    read_lines_back,
    write_csv,
    write_lines,
)
from revlens.sources.tables import read_lines, read_prepared


def parse_review_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records of the raw review CSV files as typed rows."""
    valid, _ = csv_records.parse(read_lines(spark, folder))
    return valid


def invalid_review_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the raw review CSV files that cannot be loaded, with the reason."""
    return csv_records.invalid(csv_records.checked_records(read_lines(spark, folder)))


def infer_review_csv_types(spark: SparkSession, folder: str) -> DataFrame:
    """Column types an inferred-schema reader would give the CSV files."""
    return csv_records.inferred_types(read_lines(spark, folder))


def positional_review_fields(spark: SparkSession, folder: str) -> DataFrame:
    """CSV lines split on every comma, as the line-based jobs read them."""
    return csv_records.positional_fields(read_lines(spark, folder))


def prepared_from_csv_rows(valid: DataFrame) -> DataFrame:
    """Prepared reviews from typed CSV rows: UTC year and cleaned text."""
    return valid.select(
        "review_id",
        "product_id",
        "user_id",
        "helpful_num",
        "helpful_den",
        "score",
        epoch_to_year("time_s").alias("review_year"),
        clean_text("review_text").alias("review_text"),
    )


def csv_to_prepared_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """From raw CSV lines to prepared reviews: parse, validate, year, clean text."""
    valid, _ = csv_records.parse(read_lines(spark, folder))
    return prepared_from_csv_rows(valid)


def load_csv_lines(
    spark: SparkSession, lines: DataFrame, table_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Load CSV line tables: valid rows overwrite ``table_path`` (Parquet);
    invalid records with file, first line and text go to ``quarantine_path``.

    The checked records are checkpointed once so both outputs come from the
    same parse.
    """
    from revlens.session import cut_lineage

    checked = cut_lineage(csv_records.checked_records(lines))
    valid = csv_records.typed_rows(checked.where(F.col("reason").isNull()))
    bad = csv_records.invalid(checked)
    valid.write.mode("overwrite").parquet(table_path)
    bad.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(table_path), spark.read.parquet(quarantine_path)


def load_reviews(spark: SparkSession, lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Load CSV line tables as :func:`load_csv_lines` does, and account for the records of each file.

    ``(file_name, n_records, n_loaded, n_invalid, n_ids, first_time_s, last_time_s)``: what was
    loaded is counted in the stored table. Files without records have a row of zeros.
    """
    loaded, invalid = load_csv_lines(spark, lines, table_path, quarantine_path)
    stored = loaded.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_loaded"),
        F.count_distinct("review_id").alias("n_ids"),
        F.min("time_s").alias("first_time_s"),
        F.max("time_s").alias("last_time_s"),
    )
    aside = invalid.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_invalid"))
    files = lines.select("file_name").distinct().join(stored, "file_name", "left").join(aside, "file_name", "left")
    files = files.fillna(0, ["n_loaded", "n_ids", "n_invalid"])
    total = (F.col("n_loaded") + F.col("n_invalid")).alias("n_records")
    return files.select("file_name", total, "n_loaded", "n_invalid", "n_ids", "first_time_s", "last_time_s")


def load_reviews_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CSV export files into a reviews table; what each file gave."""
    out = scratch_path(spark, "reviews-table")
    return load_reviews(spark, read_lines(spark, folder), f"{out}/reviews", f"{out}/invalid")


def csv_lines_to_prepared_csv(
    spark: SparkSession, lines: DataFrame, out_path: str, quarantine_path: str
) -> DataFrame:
    """Parse CSV lines, quarantine invalid records, write prepared rows as CSV with a header."""
    from revlens.session import cut_lineage

    checked = cut_lineage(csv_records.checked_records(lines))
    csv_records.invalid(checked).write.mode("overwrite").parquet(quarantine_path)
    prepared = prepared_from_csv_rows(csv_records.typed_rows(checked.where(F.col("reason").isNull())))
    write_csv(prepared, out_path)
    return read_csv(spark, out_path, schema.PREPARED)


def top_words_lines(reviews: DataFrame) -> DataFrame:
    """Top products and words as comma-delimited lines, NULL written as ``\\N``.

    A line break inside a word is written as ``\\n`` or ``\\r``, so a row stays one line.
    """
    rows = ranking.top_products_top_words(reviews)
    one_line = F.replace(F.replace("word", F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))
    rows = rows.withColumn("word", one_line)
    cols = ["review_year", "product_id", "n_reviews", "word", "word_count"]
    return rows.select(delimited_line(cols).alias("line"), *cols)


def export_top_words_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Write top products and words as headerless comma-delimited text; return the lines."""
    out = scratch_path(spark, "top-words")
    lines = top_words_lines(read_prepared(spark, folder))
    order = [F.col("review_year"), F.col("product_id"), F.desc("n_reviews"), F.desc("word_count"), F.col("word")]
    write_lines(lines.orderBy(*order).select("line"), out)
    return read_lines_back(spark, out)


def export_appreciation_text(spark: SparkSession, folder: str) -> DataFrame:
    """Write appreciation lines (user, tab, six decimals) in rank order; return them."""
    out = scratch_path(spark, "appreciation")
    write_lines(appreciation.appreciation_lines(read_prepared(spark, folder)), out)
    return read_lines_back(spark, out)


def export_affinity_groups_text(spark: SparkSession, folder: str) -> DataFrame:
    """Write affinity groups as tab-separated lines ordered by first user; return them."""
    out = scratch_path(spark, "affinity-groups")
    groups = affinity.groups_of_users(read_prepared(spark, folder))
    write_lines(affinity.affinity_group_lines(groups), out)
    return read_lines_back(spark, out)


def export_prepared_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write prepared reviews as CSV with a header and return the files read back."""
    out = scratch_path(spark, "prepared-csv")
    write_csv(read_prepared(spark, folder), out)
    return read_csv(spark, out, schema.PREPARED)
