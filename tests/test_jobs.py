"""Jobs that write: monthly upserts resume without repeating work, the job runner."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from revlens import schema
from revlens.operators.appreciation import appreciation_at, appreciation_history
from revlens.plans.feed import upsert_by_month
from revlens.plans.jobs import run_jobs


def _arrival(rid, score, month, day=1, votes=(0, 0)):
    return (rid, "P1", "U1", None, votes[0], votes[1], score, 1303862400, None, "text",
            dt.datetime(2011, month, day, 12, 0, 0))


def test_upsert_resumes_and_ignores_reruns(spark, tmp_path):
    rows = [
        _arrival(1, 3, 1), _arrival(1, 3, 1), _arrival(2, 5, 1),
        _arrival(1, 4, 2, votes=(1, 2)), _arrival(3, 1, 2),
        _arrival(1, 5, 3, 2, votes=(2, 3)), _arrival(2, 2, 3, 5), _arrival(2, 2, 3, 5),
    ]
    feed = spark.createDataFrame(rows, schema.RAW_FEED)
    table = str(tmp_path / "reviews")
    first = feed.where(F.month("loaded_at") <= 2)
    upsert_by_month(spark, first, table)
    final = upsert_by_month(spark, feed, table)
    again = upsert_by_month(spark, feed, table)
    got = {r.review_id: (r.score, r.n_arrivals, r.first_loaded_at.month) for r in final.collect()}
    assert got == {1: (5, 3, 1), 2: (2, 2, 1), 3: (1, 1, 2)}
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, final.collect()))


def test_run_jobs_writes_all_outputs(spark, data_root, tmp_path):
    summary = {r.job: r.n_rows for r in run_jobs(spark, os.path.join(data_root, "sf0.001"), str(tmp_path)).collect()}
    assert set(summary) == {"prepared", "top_words", "word_lists", "appreciation", "affinity_groups"}
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "review_raw.parquet")).count()
    assert summary["prepared"] == raw and summary["top_words"] > 0


def test_write_steps(spark, data_root, tmp_path):
    from revlens.plans import jobs
    from revlens.sources.tables import read_prepared

    folder = os.path.join(data_root, "sf0.001")
    current = jobs.write_current_reviews(spark, folder, str(tmp_path / "current"))
    assert current.count() == current.select("review_id").distinct().count()
    checked = jobs.write_validated(spark, folder, str(tmp_path / "clean"), str(tmp_path / "quarantine"))
    clean = spark.read.parquet(str(tmp_path / "clean")).count()
    bad = spark.read.parquet(str(tmp_path / "quarantine"))
    assert clean + bad.count() == checked.count() and "problem" in bad.columns
    paths = jobs.write_resized_sets(spark, read_prepared(spark, folder), str(tmp_path / "sizes"))
    assert set(paths) == {"half", "double", "quadruple"}
    lines = [r.line for r in jobs.word_list_lines(read_prepared(spark, folder)).collect()]
    assert all(len(line.split("\t")) == 4 for line in lines)
    try:
        jobs.run_jobs(spark, folder, folder)
        raise AssertionError("writing over the input must be refused")
    except ValueError:
        pass


def test_csv_lines_load_into_tables_and_prepared_files(spark, data_root, tmp_path):
    from revlens.plans import files
    from revlens.sources.tables import read_lines

    folder = os.path.join(data_root, "sf0.001")
    lines = read_lines(spark, folder)
    rows, bad = files.load_csv_lines(spark, lines, str(tmp_path / "rows"), str(tmp_path / "bad"))
    assert rows.count() > 0
    assert sorted(map(tuple, bad.collect())) == sorted(map(tuple, files.invalid_review_csv_records(spark, folder).collect()))
    prepared = files.csv_lines_to_prepared_csv(spark, lines, str(tmp_path / "csv"), str(tmp_path / "bad-2"))
    found = files.csv_to_prepared_reviews(spark, folder)
    assert found.count() == rows.count()
    assert found.exceptAll(prepared).isEmpty() and prepared.exceptAll(found).isEmpty()


def test_upsert_finds_rows_that_come_late(spark, tmp_path):
    rows = [_arrival(1, 3, 5, 9), _arrival(2, 4, 5, 9), _arrival(3, 5, 5, 8), _arrival(1, 2, 4, 1)]
    feed = spark.createDataFrame(rows, schema.RAW_FEED)
    table = str(tmp_path / "reviews")
    assert upsert_by_month(spark, feed.where("review_id = 1 and score = 3"), table).count() == 1
    final = {r.review_id: (r.score, r.n_arrivals) for r in upsert_by_month(spark, feed, table).collect()}
    assert final == {1: (3, 2), 2: (4, 1), 3: (5, 1)}
    # A feed that has dropped its old rows takes nothing out of the table.
    assert upsert_by_month(spark, feed.where("review_id = 2"), table).count() == 3


def test_upsert_knows_what_each_month_changes(spark, tmp_path):
    from revlens.operators import feed as feeds
    from revlens.sources import arrivals

    rows = [_arrival(1, 3, 1), _arrival(1, 4, 1, 9), _arrival(2, 5, 1), _arrival(1, 4, 2), _arrival(3, 1, 2), _arrival(3, 2, 3)]
    feed = spark.createDataFrame(rows, schema.RAW_FEED)
    table = str(tmp_path / "reviews")
    for last in (1, 3):
        upsert_by_month(spark, feed.where(F.month("loaded_at") <= last), table)
    stored = arrivals.read(spark, f"{table}/arrivals", schema.RAW_FEED)
    found = {r.month.month: (r.n_inserted, r.n_replaced) for r in feeds.month_changes(stored).collect()}
    assert found == {1: (2, 0), 2: (1, 1), 3: (0, 1)}
    assert upsert_by_month(spark, feed.where("false"), table + "-empty").count() == 0


def test_small_batches_read_a_small_part_of_the_table(spark, tmp_path):
    from revlens.sources import arrivals

    rows = [_arrival(k, 3, 1 + k % 12) for k in range(3000)]
    table = str(tmp_path / "arrivals")
    spark.conf.set(arrivals.BUCKETS_KEY, "64")
    arrivals.write_batch(spark.createDataFrame(rows, schema.RAW_FEED), table, "review_id", F.lit("0"))
    stored = arrivals.read(spark, table, schema.RAW_FEED)
    ids = spark.createDataFrame([(5,), (5,), (77,)], "review_id bigint")
    found = arrivals.lookup(stored, ids)
    assert sorted(r.review_id for r in found.collect()) == [5, 77]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [bucket" in plan
    buckets = [r[0] for r in ids.select(arrivals.bucket_of(spark, "review_id")).distinct().collect()]
    spark.conf.unset(arrivals.BUCKETS_KEY)
    assert len(buckets) <= 2 and stored.where(F.col("bucket").isin(buckets)).count() < 3000 / 16


def test_arrivals_count_once_wherever_the_feed_is_cut(spark, tmp_path):
    # Made-up arrivals; repeats and a month go on after the cut.
    rows = [_arrival(1, 3, 1), _arrival(1, 3, 1), _arrival(1, 4, 1, 9), _arrival(1, 4, 2), _arrival(2, 5, 2)]
    from revlens.operators import feed as feeds
    from revlens.sources import arrivals

    for cut in range(len(rows) + 1):
        table = str(tmp_path / f"cut-{cut}")
        for k, part in enumerate((rows[:cut], rows[cut:], rows[cut:])):  # the last batch is written twice
            arrivals.write_batch(spark.createDataFrame(part, schema.RAW_FEED), table, "review_id", F.lit(str(min(k, 1))))
        merged = feeds.merged_reviews(arrivals.read(spark, table, schema.RAW_FEED))
        found = {r.review_id: (r.score, r.n_arrivals, r.n_months) for r in merged.collect()}
        assert found == {1: (4, 3, 2), 2: (5, 1, 1)}


def test_appreciation_of_a_past_month(spark):
    """Made-up arrivals: one review gets new votes in May, another goes over to a second user."""
    rows = [
        (1, "2010-04-03 00:00:00", "ann", 1, 2),
        (1, "2010-05-09 00:00:00", "ann", 3, 4),
        (2, "2010-04-30 23:59:59", "bob", 1, 1),
        (2, "2010-06-01 00:00:00", "ann", 1, 4),
    ]
    feed = spark.createDataFrame(rows, "review_id bigint, loaded_at string, user_id string, helpful_num int, helpful_den int")
    history = appreciation_history(feed.withColumn("loaded_at", feed.loaded_at.cast("timestamp")))
    at = lambda month: {tuple(r) for r in appreciation_at(history, month).collect()}
    assert at("2010-03-01") == set()
    assert at("2010-04-01") == {("ann", 1, 0.5), ("bob", 1, 1.0)}
    assert at("2010-05-01") == {("ann", 1, 0.75), ("bob", 1, 1.0)}
    assert at("2010-06-01") == {("ann", 2, 0.5)}
