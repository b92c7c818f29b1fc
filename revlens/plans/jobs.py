"""The review jobs end to end, from raw feed files to result files.

Run from the command line::

    spark-submit -m revlens.plans.jobs --input /data/reviews --output /out/run-1

``--input`` is a folder holding ``review_raw.parquet``. The run writes:

* ``prepared/``: prepared reviews as CSV with a header;
* ``top_words/``: per year the ten most-reviewed products and five top
  words of each, comma-delimited, ordered by year, product and counts;
* ``word_lists/``: per top product, its words and their counts as tab-separated lists;
* ``appreciation/``: user and appreciation, comma-delimited, best first;
* ``affinity_groups/``: users, tab, shared products, ordered by first user.

Each later job reads the prepared CSV back with the declared eight-column
schema, as a separate run reading the file would. No staging table is
created, so none is left behind. The other writers here produce the keyed
current-review table, the clean and quarantine split of the raw feed, and
the resized review sets.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import schema
from revlens.operators import affinity, appreciation, feed, ranking, resize
from revlens.plans.files import top_words_lines
from revlens.session import build_session, scratch_path
from revlens.sources.files import read_csv, read_lines_back, write_csv, write_lines
from revlens.sources.tables import read_raw_feed


def write_keyed(df: DataFrame, path: str, key: str = "review_id") -> str:
    """Write a table clustered by ``key``: hash-partitioned on it and sorted within files.

    Later joins and lookups on the key read few row groups per file.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df.repartition(n, key).sortWithinPartitions(key).write.mode("overwrite").parquet(path)
    return path


def write_current_reviews(spark: SparkSession, input_folder: str, path: str) -> DataFrame:
    """Write the latest arrival of every review as a table keyed by ``review_id``."""
    write_keyed(feed.current_reviews(read_raw_feed(spark, input_folder)), path)
    return spark.read.parquet(path)


def write_validated(spark: SparkSession, input_folder: str, clean: str, quarantine: str) -> DataFrame:
    """Split distinct arrivals into a clean table and a quarantine table with ``problem``."""
    from revlens.session import cut_lineage

    checked = cut_lineage(feed.validated(read_raw_feed(spark, input_folder)), "validated")
    checked.where(F.col("problem").isNull()).drop("problem").write.mode("overwrite").parquet(clean)
    checked.where(F.col("problem").isNotNull()).write.mode("overwrite").parquet(quarantine)
    return checked.select("review_id", "loaded_at", "problem")


def write_resized_sets(spark: SparkSession, prepared: DataFrame, output_folder: str) -> dict[str, str]:
    """Write the half, double and quadruple sets, each as CSV with a header in its own folder."""
    out = output_folder.rstrip("/")
    span = resize.id_span(prepared)
    sets = {
        "half": resize.halve(prepared),
        "double": resize.replicate(prepared, 1, span),
        "quadruple": resize.replicate(prepared, 2, span),
    }
    return {label: write_csv(df, f"{out}/{label}") for label, df in sets.items()}


def word_list_lines(reviews: DataFrame) -> DataFrame:
    """``line``: year, product, words joined by ', ', counts joined by ', ', tab-separated."""
    lists = ranking.top_products_word_lists(reviews)
    line = F.concat_ws(
        "\t",
        F.col("review_year").cast("string"),
        "product_id",
        F.array_join("words", ", "),
        F.array_join(F.transform("counts", lambda c: c.cast("string")), ", "),
    )
    return lists.select(line.alias("line"), "review_year", "product_id")


def appreciation_csv_lines(reviews: DataFrame) -> DataFrame:
    """``line``: user id and appreciation joined by a comma, in rank order."""
    ranked = appreciation.user_appreciation(reviews, ordered=False)
    line = F.concat_ws(",", "user_id", F.col("appreciation").cast("string"))
    return ranked.select(line.alias("line"), "appreciation", "user_id").orderBy(
        *appreciation.rank_order()
    ).select("line")


def run_jobs(spark: SparkSession, input_folder: str, output_folder: str) -> DataFrame:
    """Run preparation and the three jobs; return ``(job, path, n_rows)`` per output.

    The output folder must not be the input folder: prepared data never
    replaces the raw data it came from.
    """
    out = output_folder.rstrip("/")
    if out == input_folder.rstrip("/"):
        raise ValueError("the output folder must differ from the input folder")
    prepared_path = write_csv(feed.prepare(read_raw_feed(spark, input_folder)), f"{out}/prepared")
    prepared = read_csv(spark, prepared_path, schema.PREPARED)

    top = top_words_lines(prepared)
    order = [F.col("review_year"), F.col("product_id"), F.desc("n_reviews"), F.desc("word_count"), F.col("word")]
    write_lines(top.orderBy(*order).select("line"), f"{out}/top_words")
    write_lines(appreciation_csv_lines(prepared), f"{out}/appreciation")
    write_lines(word_list_lines(prepared).orderBy("review_year", "product_id").select("line"), f"{out}/word_lists")
    groups = affinity.groups_of_users(prepared)
    write_lines(affinity.affinity_group_lines(groups), f"{out}/affinity_groups")

    outputs = [("prepared", prepared_path)] + [
        (job, f"{out}/{job}")
        for job in ("top_words", "word_lists", "appreciation", "affinity_groups")
    ]
    counts = []
    for job, path in outputs:
        rows = prepared if job == "prepared" else read_lines_back(spark, path)
        counts.append((job, path, rows.count()))
    return spark.createDataFrame(counts, "job string, path string, n_rows bigint")


def run_review_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """All review jobs over the tables in ``folder``, written under a fresh folder."""
    return run_jobs(spark, folder, scratch_path(spark, "review-jobs"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run the review jobs from a raw feed folder.")
    parser.add_argument("--input", required=True, help="folder holding review_raw.parquet")
    parser.add_argument("--output", required=True, help="folder to write the results to")
    args = parser.parse_args(argv)
    spark = build_session(app="revlens-review-jobs")
    run_jobs(spark, args.input, args.output).show(truncate=False)


if __name__ == "__main__":
    main()
