"""Every query with reference SQL returns what the SQL states, on two data sets.

``sf0.01`` is the regular scale; ``odd`` is a small copy with NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from revlens.plans import feed, files, reference_sql, reviews
from tests.compare import assert_same

SLOW = {"upsert_reviews_by_batch", "frequent_liked_product_sets"}


def _pairs():
    out = []
    for mod in (reviews, feed, files):
        for name in sorted(dir(mod)):
            fn = getattr(mod, name)
            if callable(fn) and getattr(fn, "__module__", "") == mod.__name__ and not name.startswith("_"):
                sql = getattr(reference_sql, name.upper(), None)
                if isinstance(sql, str):
                    out.append((name, fn, sql))
    return out


PAIRS = _pairs()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", [p for p in PAIRS if p[0] not in SLOW], ids=lambda x: x if isinstance(x, str) and " " not in x else "")
def test_matches_reference_sql(spark, data_root, scale, name, fn, sql):
    folder = os.path.join(data_root, scale)
    assert_same(fn(spark, folder), folder, sql)


@pytest.mark.parametrize("name,fn,sql", [p for p in PAIRS if p[0] in SLOW], ids=lambda x: x if isinstance(x, str) and " " not in x else "")
def test_slow_queries_match_reference_sql(spark, data_root, name, fn, sql):
    folder = os.path.join(data_root, "sf0.001")
    assert_same(fn(spark, folder), folder, sql)


def test_every_reference_sql_has_a_query():
    names = {p[0].upper() for p in PAIRS}
    constants = {
        k for k, v in vars(reference_sql).items()
        if k.isupper() and not k.startswith("_") and isinstance(v, str)
    }
    assert constants <= names, constants - names


@pytest.mark.parametrize("name", ["prepare_reviews", "epoch_transform_rows", "raw_top_products_top_words"])
def test_years_do_not_depend_on_session_time_zone(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.01")
    fn = getattr(feed, name)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same(fn(spark, folder), folder, getattr(reference_sql, name.upper()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
