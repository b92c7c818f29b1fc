"""One function per query over the tables of a folder: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import decontaminate, languages, licenses, neardup, packing, scoring, secretscan, sequences, tokencounts, topk, urls, vectorblocks
from revlens.llm.textblocks import send_small_batches
from revlens.session import checkpoint_root


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    send_small_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str, folder: str | None = None) -> str:
    """The content of a vocabulary file in ``folder`` or, by default, in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document stands in sequences of at most 1024 tokens."""
    pieces = packing.token_pieces(_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(digests)


def packed_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as rows of 2048 token ids with segment lengths and positions."""
    return sequences.packed_sequences(_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    counted = tokencounts.token_counts(
        _table(spark, folder, "documents"),
        vocabulary("word_bpe_49k.json"),
        f"{checkpoint_root(spark)}/token-counts",  # later runs find the counts of this one
        tokencounts.single_spaces,
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text, learnt from two thirds of the labelled documents."""
    documents = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = languages.learn_languages(documents.where(~held_out))
    found = languages.predict_languages(documents, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 85 % alike."""
    found = neardup.near_duplicates(_table(spark, folder, "documents"), size=3, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the passages' places."""
    return decontaminate.benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors most similar to every fiftieth one, by integer inner product."""
    vectors = vectorblocks.integer_vectors(_table(spark, folder, "embeddings"))
    return topk.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block each page, by its url."""
    return urls.judge_urls(_table(spark, folder, "pages"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document, with their labels."""
    found = licenses.license_spans(_table(spark, folder, "documents"))
    listed = lambda names: F.array_join(F.array_sort(F.array_distinct(names)), ",")
    base, more = F.col("phrases.label"), F.col("templates.label")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"),
        F.array_max("phrases.first_word").alias("last_word"),
        listed(base).alias("base_labels"),
        listed(F.concat(base, more)).alias("labels"),
        F.coalesce(F.array_max(F.concat("phrases.covered", "templates.covered")), F.lit(0.0)).alias("score"),
        "templates",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a model of nine tenths of the corpus."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return scoring.score_documents(_table(spark, folder, "documents"), held_out)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and random-looking strings of every document, by their places."""
    found = secretscan.secret_spans(_table(spark, folder, "documents"))
    forms = [form.kind for form in secretscan.FORMS]
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["after"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in forms],
        F.sha2(written(F.filter("secrets", lambda s: s["kind"].isin(forms))), 256).alias("base_sha256"),
        written("secrets").alias("spans"),
    )
