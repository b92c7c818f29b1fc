"""Most-reviewed products per year and the most frequent words of each.

Products rank by their number of review rows in a year; ties go to the
larger ``product_id``. Words are the space-separated pieces of the cleaned
text, counted as occurrences over the product's reviews in that year; ties
go to the larger word. Both orders are total, so results are repeatable.

Plan shape: count reviews per (year, product) with a partial aggregate,
keep the top products with a window group limit (Spark keeps only the top
rows of each partition before the shuffle), semi-join the reviews to those
few keys, and only then split texts into words. Tokenising only the winning
products is what keeps the word count small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.text import split_words
from revlens.operators.ordering import row_numbers
from revlens.session import cut_lineage

KEYS = ["review_year", "product_id"]


def keyed_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with a year and a product; every other row counts."""
    return reviews.where(F.col("review_year").isNotNull() & F.col("product_id").isNotNull())


def review_counts(reviews: DataFrame) -> DataFrame:
    """``(review_year, product_id, n_reviews)``: rows per key, repeats included."""
    return keyed_reviews(reviews).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_reviews"))


def _product_order():
    return [F.desc("n_reviews"), F.desc("product_id")]


def top_products(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with most reviews per year, with ``year_rank``."""
    w = Window.partitionBy("review_year").orderBy(*_product_order())
    return counts.withColumn("year_rank", F.row_number().over(w)).where(F.col("year_rank") <= k)


def rank_all_products(counts: DataFrame) -> DataFrame:
    """Every product of every year with its distinct, gapless ``year_rank``.

    A year can hold a large share of all products, so the numbering is done
    by range partitioning rather than one window task per year.
    """
    ranked = row_numbers(counts, ["review_year"], _product_order(), name="year_rank")
    return ranked.select("review_year", "product_id", "n_reviews", "year_rank")


def review_counts_per_year_product(reviews: DataFrame) -> DataFrame:
    """Review count and in-year rank of every product in every year."""
    return rank_all_products(review_counts(reviews))


def word_occurrences(reviews: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row ``(review_year, product_id, word)`` per word occurrence."""
    return keyed_reviews(reviews).select(
        *KEYS, F.explode(split_words("review_text", keep_empty)).alias("word")
    )


def word_counts(reviews: DataFrame, keep_empty: bool = False) -> DataFrame:
    """``(review_year, product_id, word, word_count)`` over all products."""
    return (
        word_occurrences(reviews, keep_empty)
        .groupBy(*KEYS, "word")
        .agg(F.count(F.lit(1)).alias("word_count"))
    )


def top_words(counts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent words per (year, product), with ``word_rank``."""
    w = Window.partitionBy(*KEYS).orderBy(F.desc("word_count"), F.desc("word"))
    return counts.withColumn("word_rank", F.row_number().over(w)).where(F.col("word_rank") <= k)


def top_products_top_words(
    reviews: DataFrame, n_products: int = 10, n_words: int = 5, keep_empty: bool = False, keep_wordless: bool = True
) -> DataFrame:
    """Per year, the top products and the top words of each, as flat rows.

    A top product without words gives one row with NULL word columns, or none
    if ``keep_wordless`` is off; no other product takes its place.
    """
    products = top_products(review_counts(reviews), n_products).drop("year_rank")
    # The kept keys are at most n_products per year; adaptive execution
    # broadcasts them once their real size is known.
    kept = keyed_reviews(reviews).join(products.select(*KEYS), KEYS, "left_semi")
    return words_of_products(products, kept, n_words, keep_empty, keep_wordless)


def words_of_products(
    products: DataFrame, reviews: DataFrame, n_words: int = 5, keep_empty: bool = False, keep_wordless: bool = True
) -> DataFrame:
    """The given products, a row per year and product with ``n_reviews``, with their top words in ``reviews``."""
    words = top_words(word_counts(reviews, keep_empty), n_words)
    return products.join(words, KEYS, "left" if keep_wordless else "inner").select(
        F.col("review_year").cast("int"),
        "product_id",
        F.col("n_reviews").cast("bigint"),
        "word",
        F.col("word_count").cast("bigint"),
        F.col("word_rank").cast("int"),
    )


def distinctive_words(reviews: DataFrame, n_products: int = 10, n_words: int = 5) -> DataFrame:
    """Per year, the top products and the words that are more frequent there than in all reviews.

    ``excess`` is how often a word occurs in a product's texts beyond its share in all
    texts of the year. Words are ranked by the exact value; ties go to the larger word.
    """
    products = top_products(review_counts(reviews), n_products).select(*KEYS)
    own = word_counts(keyed_reviews(reviews).join(products, KEYS, "left_semi"))
    year = word_occurrences(reviews).groupBy("review_year", "word").agg(F.count(F.lit(1)).alias("year_count"))
    year = cut_lineage(year, "year-words")
    in_product = own.groupBy(*KEYS).agg(F.sum("word_count").alias("_p"))
    in_year = year.groupBy("review_year").agg(F.sum("year_count").alias("_y"))
    both = own.join(year, ["review_year", "word"]).join(in_product, KEYS).join(in_year, "review_year")
    wide = lambda c: F.col(c).cast("decimal(18,0)")
    over = wide("word_count") * wide("_y") - wide("year_count") * wide("_p")
    best = Window.partitionBy(*KEYS).orderBy(F.desc("_over"), F.desc("word"))
    ranked = both.withColumn("_over", over).where(F.col("_over") > 0).withColumn("word_rank", F.row_number().over(best))
    excess = (F.col("_over").cast("double") / F.col("_y")).alias("excess")
    return ranked.where(F.col("word_rank") <= n_words).select(*KEYS, "word", "word_count", "year_count", excess, "word_rank")


def praise_and_complaints(reviews: DataFrame, n_words: int = 5, min_score: int = 4) -> DataFrame:
    """Per product, the words that set its good reviews (``min_score`` or more) apart from its bad ones, and the reverse.

    A word leans to the side where it has the larger share of all word occurrences.
    ``praise_words`` and ``complaint_words`` hold the words that lean furthest, with their
    counts on that side. The lean is compared as an exact integer; ties go to the larger
    word. Products without words on both sides have no row.
    """
    rated = reviews.dropna(subset=["product_id", "score", "review_text"]).withColumn("good", F.col("score") >= min_score)
    rows = rated.groupBy("product_id").agg(F.count_if("good").alias("n_good"), F.count_if(~F.col("good")).alias("n_bad"))
    words = rated.select("product_id", "good", F.explode(split_words("review_text")).alias("word"))
    words = words.groupBy("product_id", "word").agg(F.count_if("good").alias("g"), F.count_if(~F.col("good")).alias("b"))
    words = cut_lineage(words, "leaning-words")
    sides = words.groupBy("product_id").agg(F.sum("g").alias("all_g"), F.sum("b").alias("all_b")).where("all_g > 0 and all_b > 0")
    wide = lambda c: F.col(c).cast("decimal(18,0)")
    lean = wide("g") * wide("all_b") - wide("b") * wide("all_g")
    leaning = words.join(sides, "product_id").select("product_id", "word", "g", "b", lean.alias("lean"))

    def furthest(side: DataFrame, count: str, name: str) -> DataFrame:
        # Ranked apart, so that each side keeps only its first words before the shuffle.
        order = Window.partitionBy("product_id").orderBy(F.desc(F.abs("lean")), F.desc("word"))
        first = side.withColumn("place", F.row_number().over(order)).where(F.col("place") <= n_words)
        listed = first.groupBy("product_id").agg(F.array_sort(F.collect_list(F.struct("place", "word", count))).alias("w"))
        return listed.select("product_id", F.col("w.word").alias(f"{name}_words"), F.col(f"w.{count}").alias(f"{name}_counts"))

    out = sides.select("product_id").join(rows, "product_id")
    out = out.join(furthest(leaning.where("lean > 0"), "g", "praise"), "product_id", "left")
    out = out.join(furthest(leaning.where("lean < 0"), "b", "complaint"), "product_id", "left")
    lists = [f"{side}_{kind}" for side in ("praise", "complaint") for kind in ("words", "counts")]
    empty = {"words": F.array().cast("array<string>"), "counts": F.array().cast("array<bigint>")}
    return out.select("product_id", "n_good", "n_bad", *(F.coalesce(c, empty[c.split("_")[1]]).alias(c) for c in lists))


def top_word_maps(reviews: DataFrame, n_words: int = 5) -> DataFrame:
    """``(review_year, product_id, n_rows, top_words)``: rows and a map of the top words per key."""
    words = top_words(word_counts(reviews), n_words).groupBy(*KEYS).agg(
        F.map_from_entries(F.collect_list(F.struct("word", "word_count"))).alias("top_words")
    )
    counted = review_counts(reviews).withColumnRenamed("n_reviews", "n_rows")
    empty = F.create_map().cast("map<string,bigint>")
    return counted.join(words, KEYS, "left").select(*KEYS, "n_rows", F.coalesce("top_words", empty).alias("top_words"))


def top_products_word_lists(
    reviews: DataFrame, n_products: int = 10, n_words: int = 5
) -> DataFrame:
    """Per year, the top products, each with parallel lists of top words and counts."""
    flat = top_products_top_words(reviews, n_products, n_words)
    entries = F.array_sort(
        F.collect_list(
            F.when(F.col("word").isNotNull(), F.struct("word_rank", "word", "word_count"))
        )
    )
    grouped = flat.groupBy(*KEYS, "n_reviews").agg(entries.alias("_e"))
    return grouped.select(
        *KEYS,
        "n_reviews",
        F.transform("_e", lambda e: e["word"]).alias("words"),
        F.transform("_e", lambda e: e["word_count"]).alias("counts"),
    )


def word_count_maps(reviews: DataFrame) -> DataFrame:
    """One ``word -> count`` map per (year, product); empty when it has no words."""
    keys = keyed_reviews(reviews).select(*KEYS).distinct()
    maps = word_counts(reviews).groupBy(*KEYS).agg(
        F.map_from_entries(F.collect_list(F.struct("word", "word_count"))).alias("word_counts")
    )
    empty = F.create_map().cast("map<string,bigint>")
    return keys.join(maps, KEYS, "left").select(
        *KEYS, F.coalesce("word_counts", empty).alias("word_counts")
    )


def top_words_all_products(reviews: DataFrame, n_words: int = 5) -> DataFrame:
    """The top words of every (year, product), not only the top products."""
    return top_words(word_counts(reviews), n_words).select(
        *KEYS, "word", "word_count", F.col("word_rank").cast("int")
    )


# Reviews per partial text of a group when texts are concatenated.
_CONCAT_BUCKET = 1 << 12


def concat_review_texts(reviews: DataFrame) -> DataFrame:
    """All non-NULL texts of each (year, product) joined by one space, in id order.

    Texts are first joined within buckets of consecutive review ids, then the
    partial texts are joined in bucket order, so a product with a large share
    of reviews is assembled by many tasks before the last step.
    """
    base = keyed_reviews(reviews).select(*KEYS, "review_id", "review_text")
    bucket = F.floor(F.col("review_id") / F.lit(_CONCAT_BUCKET))

    def ordered_text(order_col):
        entries = F.array_sort(F.collect_list(F.struct(order_col, "review_text")))
        return F.concat_ws(" ", F.transform(entries, lambda s: s["review_text"]))

    parts = (
        base.where(F.col("review_text").isNotNull())
        .withColumn("_bucket", bucket)
        .groupBy(*KEYS, "_bucket")
        .agg(ordered_text("review_id").alias("review_text"))
    )
    joined = parts.groupBy(*KEYS).agg(ordered_text("_bucket").alias("all_text"))
    keys = base.select(*KEYS).distinct()
    return keys.join(joined, KEYS, "left").select(
        *KEYS, F.coalesce("all_text", F.lit("")).alias("all_text")
    )
