"""Token counts of texts, kept in a table under the digests of text and tokenizer.

Corpora are counted again and again while they change little. A text's count is
stored under the digest of its normalised content and the digest of the
vocabulary, so only contents that no earlier run has counted are encoded, each
once, however many documents share them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.encoder import encoder
from revlens.llm.textblocks import blocks
from revlens.session import cut_lineage

STORED = "digest binary, tokenizer string, n_tokens bigint"


def same_text(text: Column) -> Column:
    """No normalisation: fits every tokenizer."""
    return text


def single_spaces(text: Column) -> Column:
    """Runs of ASCII white space as one space, for tokenizers that drop white space."""
    return F.regexp_replace(text, r"[\t\n\r ]+", " ")


def token_counts(documents: DataFrame, vocabulary: str, cache: str, normalise=same_text) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every document.

    ``vocabulary`` is the content of a ``tokenizers`` file, ``cache`` the folder
    of the stored counts, which is made if it does not exist. ``normalise`` maps
    the text column to one with the same token counts and fewer distinct values.
    New contents are appended before the result is read, so a run that fails
    later leaves its counts for the next one. A null text counts as empty, with
    0 bytes and 0 tokens; repeated rows stay; other columns are not read.
    """
    spark = documents.sparkSession
    version = hashlib.sha256(vocabulary.encode()).hexdigest()
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = documents.select(
        F.col("doc_id").cast("bigint"), F.octet_length(text).cast("bigint").alias("n_bytes"), normalise(text).alias("text")
    ).withColumn("digest", F.unhex(F.sha2("text", 256)))

    # An append without rows makes a new cache readable.
    spark.createDataFrame([], STORED).write.mode("append").parquet(cache)

    def stored() -> DataFrame:
        own = spark.read.schema(STORED).parquet(cache).where(F.col("tokenizer") == version)
        # Two runs at once may both have stored a content.
        return own.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(vocabulary)
        for batch in batches:
            for block in blocks(batch.column(1)):
                n = own.lengths(block)
                digests = batch.column(0).slice(block.first, block.n)
                yield pa.RecordBatch.from_arrays(
                    [digests, pa.array([version] * block.n), pa.array(n)], names=["digest", "tokenizer", "n_tokens"]
                )

    misses = keyed.select("digest", "text").join(stored(), "digest", "left_anti").dropDuplicates(["digest"])
    misses.mapInArrow(count, STORED).write.mode("append").parquet(cache)
    narrow = cut_lineage(keyed.drop("text"), "digests")
    return narrow.join(stored(), "digest").select("doc_id", "n_bytes", "n_tokens")
