"""Row transforms written as Python functions over pandas batches.

``transform_rows`` runs a user function on Arrow batches of a DataFrame;
the function may change columns and drop rows. Spark partitions the work,
and each task sees one batch at a time, never a whole table. Native column
expressions are faster and should be preferred; this is for logic that
Spark SQL cannot express.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timedelta

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.session import cut_lineage

RowCode = Callable[[int | None, str | None, str | None], Iterable[tuple[int, str, str]]]


def transform_rows(
    df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Apply ``fn`` to every Arrow batch of ``df``; the output has ``schema``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)


def epoch_year_rows(batch: pd.DataFrame) -> pd.DataFrame:
    """``(review_year, product_id, review_text)`` for rows with an integer time, UTC year.

    The pandas form of the scripted row transform; rows whose time is
    missing are dropped.
    """
    kept = batch[batch["time_s"].notna()]
    years = pd.to_datetime(kept["time_s"].astype("int64"), unit="s", utc=True).dt.year
    return pd.DataFrame(
        {
            "review_year": years.astype("int32"),
            "product_id": kept["product_id"],
            "review_text": kept["review_text"],
        }
    )


def year_row(time_s: int | None, product_id: str | None, text: str | None) -> list[tuple]:
    """Row code that gives one row with the UTC year of the time, or none without a time."""
    if time_s is None:
        return []
    return [((datetime(1970, 1, 1) + timedelta(seconds=time_s)).year, product_id, text)]


def _made_rows(code: RowCode, time_s: int | None, product_id: str | None, text: str | None) -> list[tuple]:
    """The rows that user code makes of one row; raises if one of them has another form."""
    made = []
    for row in code(time_s, product_id, text):
        year, *texts = row
        if len(texts) != 2 or not all(t is None or isinstance(t, str) for t in texts):
            raise TypeError("expected a year, a product id and a text")
        if year is not None and (isinstance(year, bool) or not -(2**31) <= operator.index(year) < 2**31):
            raise TypeError("expected a whole number of 32 bits as year")
        made.append((year, *texts))
    return made


def run_row_code(raw: DataFrame, code: RowCode) -> tuple[DataFrame, DataFrame]:
    """Pass ``time_s``, ``product_id`` and ``review_text`` of every row through user code.

    Returns the rows ``(review_year, product_id, review_text)`` that the code gives,
    and the failures ``(review_id, error)``: a row on which the code raises, or whose
    output has another form, gives only a failure, and the job goes on.
    """
    made = ["review_year", "product_id", "review_text"]
    types = [pa.int64(), pa.int32(), pa.string(), pa.string(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for review_id, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                try:
                    out += [(review_id, *r, None) for r in _made_rows(code, *row)]
                except Exception as error:  # whatever user code raises is reported with its row
                    out.append((review_id, None, None, None, f"{type(error).__name__}: {error}"))
            columns = zip(*out, strict=True) if out else [()] * len(types)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["review_id", *made, "error"]
            )

    rows = raw.select("review_id", "time_s", "product_id", "review_text")
    done = cut_lineage(
        rows.mapInArrow(run, "review_id bigint, review_year int, product_id string, review_text string, error string"), "row-code"
    )
    return done.where("error is null").select(*made), done.where("error is not null").select("review_id", "error")


def register_row_code(spark: SparkSession, name: str, code: RowCode) -> None:
    """Make user code a table function for SQL, as in

    ``SELECT r.review_id, t.* FROM reviews r, LATERAL name(r.time_s, r.product_id, r.review_text) t``

    It gives the rows of :func:`run_row_code`; a failure is a row with only its ``error``.
    """

    class Rows:
        def eval(self, time_s: int, product_id: str, text: str):
            try:
                made = [(*row, None) for row in _made_rows(code, time_s, product_id, text)]
            except Exception as error:  # reported in place of the row's output
                made = [(None, None, None, f"{type(error).__name__}: {error}")]
            yield from made

    schema = "review_year int, product_id string, review_text string, error string"
    spark.udtf.register(name, F.udtf(Rows, returnType=schema))
