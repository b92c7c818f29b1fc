"""From raw documents to packed training sequences, in four stages.

``STAGES`` lists each stage's name and function. A stage takes the session, the
documents that its predecessor kept and the folder of the input tables, and
returns a DataFrame. :func:`run` writes each result as Parquet before the next
stage reads it, so a lost executor never repeats a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import decontaminate, languages, neardup, packing
from revlens.llm.queries import vocabulary
from revlens.llm.textblocks import send_small_batches
from revlens.session import cut_lineage


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents whose language can be told; the labelled ones teach it."""
    send_small_batches(spark)
    return languages.keep_identified(docs, languages.learn_languages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies.

    Documents without words or without an id are in no group and stay.
    """
    send_small_batches(spark)
    return neardup.one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that hold no passage of the benchmark."""
    send_small_batches(spark)
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's token ids with their places in sequences of 1024 tokens."""
    send_small_batches(spark)
    pieces = packing.token_pieces(docs, vocabulary("byte_bpe_50k.json"))
    pieces = cut_lineage(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    # Many pieces are packed by one task, so their ids join the places afterwards.
    places = packing.pack(pieces.select("row", "length")).drop("length")
    return pieces.join(places, "row").drop("row")


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder), "pipeline")
    return docs
