"""Declared schemas of the review tables.

Raw and prepared reviews use different names for the time column
(``time_s`` in epoch seconds, ``review_year`` once reduced), so prepared
data cannot be prepared a second time by mistake.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Header of the raw review CSV export files, in file order.
CSV_HEADER = (
    "Id,ProductId,UserId,ProfileName,HelpfulnessNumerator,"
    "HelpfulnessDenominator,Score,Time,Summary,Text"
)

RAW = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("profile_name", T.StringType()),
        T.StructField("helpful_num", T.IntegerType()),
        T.StructField("helpful_den", T.IntegerType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("time_s", T.LongType()),
        T.StructField("summary", T.StringType()),
        T.StructField("review_text", T.StringType()),
    ]
)

RAW_FEED = T.StructType(RAW.fields + [T.StructField("loaded_at", T.TimestampType())])

PREPARED = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("helpful_num", T.IntegerType()),
        T.StructField("helpful_den", T.IntegerType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("review_year", T.IntegerType()),
        T.StructField("review_text", T.StringType()),
    ]
)

LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

RAW_COLUMNS = [f.name for f in RAW.fields]
RAW_FEED_COLUMNS = [f.name for f in RAW_FEED.fields]
PREPARED_COLUMNS = [f.name for f in PREPARED.fields]
