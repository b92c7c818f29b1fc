"""Raw review CSV export files, read from a table of their physical lines.

Input: one row per line ``(file_name, line_no, line)``. Records follow
RFC 4180: commas separate fields; a field opened by a double quote runs to
its closing quote and may hold commas and line feeds; a doubled quote inside
stands for one quote; elsewhere a quote is an ordinary character; an
unclosed quote runs to the end of the file.

Whether a line starts a record depends on every earlier line of its file
(an open quote carries over). A window over a whole file would put the file
in one task, and one file may hold a large share of the data. Instead:

1. Each line gets its *transition*: whether it ends inside a quote when it
   starts outside, and when it starts inside. Both are native regular
   expressions with possessive quantifiers.
2. A transition is one of four functions on {outside, inside}: identity,
   swap, or a constant. Composing a run of them needs only the last
   constant and the number of swaps after it, which window aggregates give.
3. Lines are cut into chunks of consecutive line numbers. Windows inside a
   chunk compose the lines; a window over the (much smaller) chunk table
   composes whole chunks; joining the two gives every line's start state.
4. A line starting outside a quote starts a record; every line joins the
   record started by the last such line, found by the same two-level scan.
5. Lines are grouped into records, joined with line feeds, and split into
   fields by a regular expression, all as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.values import INTEGER_PATTERN

# Lines per chunk of the two-level scan.
CHUNK_LINES = 1 << 16

# Java regular expressions. Possessive quantifiers (*+, ++) keep the engine
# from re-reading a doubled quote as a closing quote and bound backtracking.
_QUOTED_BODY = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_BODY}"[^,]*+|[^",][^,]*+|)'
_CLOSED_FROM_OUTSIDE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_CLOSED_FROM_INSIDE = rf'\A{_QUOTED_BODY}"[^,]*+(?:,{_FIELD})*+\z'
# One field preceded by its comma (a comma is put in front of the record).
_FIELD_WITH_COMMA = rf',("{_QUOTED_BODY}(?:"[^,]*+)?|[^",][^,]*+|)'
_QUOTED_VALUE = rf'(?s)^"({_QUOTED_BODY})'
_AFTER_CLOSING_QUOTE = rf'(?s)^"{_QUOTED_BODY}"(.*)$'

N_FIELDS = 10


def strip_carriage_return(c: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(c, r"\r\z", "")


def _clean_lines(lines: DataFrame) -> DataFrame:
    return lines.select(
        "file_name", "line_no", strip_carriage_return(F.col("line")).alias("line")
    )


def _compose(const_val: Column, swaps_since_const: Column, swaps_total: Column, start: Column) -> Column:
    """State after a run of transitions, starting from ``start`` (0 outside, 1 inside)."""
    return F.when(const_val.isNotNull(), (const_val + swaps_since_const) % 2).otherwise(
        (start + swaps_total) % 2
    )


def _start_states(lines: DataFrame) -> DataFrame:
    """Lines with ``inside``: 1 when the line starts inside a quoted field."""
    ends_out = F.when(F.col("line").rlike(_CLOSED_FROM_OUTSIDE), 0).otherwise(1)
    ends_in = F.when(F.col("line").rlike(_CLOSED_FROM_INSIDE), 0).otherwise(1)
    t = lines.withColumn("_a", ends_out).withColumn("_b", ends_in).withColumn(
        "_chunk", F.floor((F.col("line_no") - 1) / F.lit(CHUNK_LINES))
    )
    t = t.withColumn("_const", F.col("_a") == F.col("_b")).withColumn(
        "_swap", ((F.col("_a") == 1) & (F.col("_b") == 0)).cast("int")
    )
    w = Window.partitionBy("file_name", "_chunk").orderBy("line_no")
    through = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    t = t.withColumn("_swaps", F.sum("_swap").over(through))
    const_a = F.when(F.col("_const"), F.col("_a"))
    const_swaps = F.when(F.col("_const"), F.col("_swaps"))
    t = t.select(
        "*",
        F.last(const_a, ignorenulls=True).over(before).alias("_cb"),
        F.last(const_swaps, ignorenulls=True).over(before).alias("_sb"),
        F.last(const_a, ignorenulls=True).over(through).alias("_ct"),
        F.last(const_swaps, ignorenulls=True).over(through).alias("_st"),
    )
    # Each chunk as one transition: constant c, or a parity p to add.
    chunks = t.groupBy("file_name", "_chunk").agg(
        F.max_by(F.struct("_ct", "_st", "_swaps"), F.col("line_no")).alias("_end")
    )
    chunk_const = F.when(
        F.col("_end._ct").isNotNull(), (F.col("_end._ct") + F.col("_end._swaps") - F.col("_end._st")) % 2
    )
    chunk_par = F.when(F.col("_end._ct").isNull(), F.col("_end._swaps") % 2).otherwise(0)
    chunks = chunks.select("file_name", "_chunk", chunk_const.alias("_cc"), chunk_par.alias("_cp"))
    cw = Window.partitionBy("file_name").orderBy("_chunk")
    c_through = cw.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    c_before = cw.rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_pt", F.sum("_cp").over(c_through))
    chunks = chunks.select(
        "file_name",
        "_chunk",
        F.last("_cc", ignorenulls=True).over(c_before).alias("_lc"),
        F.last(F.when(F.col("_cc").isNotNull(), F.col("_pt")), ignorenulls=True)
        .over(c_before)
        .alias("_lp"),
        (F.col("_pt") - F.col("_cp")).alias("_pb"),
    )
    chunk_start = _compose(F.col("_lc"), F.col("_pb") - F.col("_lp"), F.col("_pb"), F.lit(0))
    chunks = chunks.select("file_name", "_chunk", chunk_start.alias("_cs"))
    t = t.join(chunks, ["file_name", "_chunk"])
    swaps_before = F.col("_swaps") - F.col("_swap")
    inside = _compose(F.col("_cb"), swaps_before - F.col("_sb"), swaps_before, F.col("_cs"))
    return t.select("file_name", "_chunk", "line_no", "line", inside.alias("inside"))


def _record_starts(states: DataFrame) -> DataFrame:
    """Lines with ``record_line``: line number of the first line of their record."""
    w = Window.partitionBy("file_name", "_chunk").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    start_no = F.when(F.col("inside") == 0, F.col("line_no"))
    t = states.withColumn("_rs", F.max(start_no).over(w))
    chunks = states.groupBy("file_name", "_chunk").agg(F.max(start_no).alias("_last"))
    carry = F.max("_last").over(
        Window.partitionBy("file_name").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    )
    chunks = chunks.select("file_name", "_chunk", carry.alias("_carry"))
    t = t.join(chunks, ["file_name", "_chunk"])
    return t.select(
        "file_name", "line_no", "line", F.coalesce("_rs", "_carry").alias("record_line")
    )


def headers(lines: DataFrame) -> DataFrame:
    """``(file_name, header)``: the first line of each file, carriage return removed."""
    first = _clean_lines(lines).groupBy("file_name").agg(
        F.min_by("line", F.col("line_no")).alias("header")
    )
    return first


def records(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, record)`` for every record that is not blank or a header.

    ``line_no`` is the record's first line; ``record`` its lines joined by
    line feeds.
    """
    cleaned = _clean_lines(lines)
    grouped = (
        _record_starts(_start_states(cleaned))
        .groupBy("file_name", "record_line")
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_lines"))
    )
    recs = grouped.select(
        "file_name",
        F.col("record_line").cast("int").alias("line_no"),
        F.array_join(F.transform("_lines", lambda x: x["line"]), "\n").alias("record"),
    )
    recs = recs.join(headers(lines), "file_name")
    return recs.where((F.col("record") != "") & (F.col("record") != F.col("header"))).drop("header")


def field_value(raw: Column) -> Column:
    """Value of one raw field: quotes removed, doubled quotes undone, empty as NULL."""
    quoted = F.concat(
        F.replace(F.regexp_extract(raw, _QUOTED_VALUE, 1), F.lit('""'), F.lit('"')),
        F.regexp_extract(raw, _AFTER_CLOSING_QUOTE, 1),
    )
    value = F.when(raw.startswith('"'), quoted).otherwise(raw)
    return F.nullif(value, F.lit(""))


def split_fields(records_df: DataFrame) -> DataFrame:
    """Adds ``fields``: the record's field values (NULL for empty fields)."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), F.col("record")), F.lit(_FIELD_WITH_COMMA), 1)
    return records_df.withColumn("fields", F.transform(raw, field_value))


def _fits(c: Column, type_name: str) -> Column:
    return c.isNull() | (c.rlike(INTEGER_PATTERN) & c.try_cast(type_name).isNotNull())


def with_reason(fields_df: DataFrame) -> DataFrame:
    """Adds ``n_fields`` and ``reason`` (NULL for a valid record)."""
    f = F.col("fields")
    n = F.size(f)
    numbers_ok = (
        F.get(f, 0).isNotNull()
        & _fits(F.get(f, 0), "bigint")
        & _fits(F.get(f, 4), "int")
        & _fits(F.get(f, 5), "int")
        & _fits(F.get(f, 6), "int")
        & _fits(F.get(f, 7), "bigint")
    )
    reason = F.when(n != N_FIELDS, F.lit("field_count")).when(~numbers_ok, F.lit("bad_number"))
    return fields_df.withColumn("n_fields", n.cast("int")).withColumn("reason", reason)


def typed_rows(valid: DataFrame) -> DataFrame:
    """Typed review columns from the fields of valid records."""
    f = F.col("fields")
    return valid.select(
        "file_name",
        "line_no",
        F.get(f, 0).cast("bigint").alias("review_id"),
        F.get(f, 1).alias("product_id"),
        F.get(f, 2).alias("user_id"),
        F.get(f, 3).alias("profile_name"),
        F.get(f, 4).cast("int").alias("helpful_num"),
        F.get(f, 5).cast("int").alias("helpful_den"),
        F.get(f, 6).cast("int").alias("score"),
        F.get(f, 7).cast("bigint").alias("time_s"),
        F.get(f, 8).alias("summary"),
        F.get(f, 9).alias("review_text"),
    )


def checked_records(lines: DataFrame) -> DataFrame:
    """Every non-blank, non-header record with its fields, field count and reason."""
    return with_reason(split_fields(records(lines)))


def parse(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid_rows, invalid_records)`` from a table of CSV lines.

    Both come from one checked-record DataFrame; callers that write both
    should persist or checkpoint it first.
    """
    checked = checked_records(lines)
    return typed_rows(checked.where(F.col("reason").isNull())), invalid(checked)


def invalid(checked: DataFrame) -> DataFrame:
    """``(file_name, line_no, n_fields, reason, record)`` of records that cannot be loaded."""
    return checked.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "n_fields", "reason", "record"
    )


# Patterns of an inferred-schema reader: integers, then decimal numbers.
_INFER_INT = r"\A[+-]?[0-9]+\z"
_INFER_DOUBLE = r"\A[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"


def inferred_types(lines: DataFrame) -> DataFrame:
    """``(position, column_name, inferred_type)`` over records with exactly ten fields.

    One aggregation pass counts, per position, the non-empty values that
    are not 32-bit integers, not 64-bit integers and not decimal numbers.
    """
    ten = split_fields(records(lines)).where(F.size("fields") == N_FIELDS)
    aggs = []
    for i in range(N_FIELDS):
        v = F.get(F.col("fields"), i)
        present = v.isNotNull()
        is_int = v.rlike(_INFER_INT)
        aggs += [
            F.count_if(present).alias(f"n{i}"),
            F.count_if(present & ~(is_int & v.try_cast("int").isNotNull())).alias(f"i{i}"),
            F.count_if(present & ~(is_int & v.try_cast("bigint").isNotNull())).alias(f"l{i}"),
            F.count_if(present & ~v.rlike(_INFER_DOUBLE)).alias(f"d{i}"),
        ]
    counts = ten.agg(*aggs)
    per_pos = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.when(F.col(f"n{i}") == 0, "STRING")
                .when(F.col(f"i{i}") == 0, "INT")
                .when(F.col(f"l{i}") == 0, "BIGINT")
                .when(F.col(f"d{i}") == 0, "DOUBLE")
                .otherwise("STRING")
                .alias("inferred_type"),
            )
            for i in range(N_FIELDS)
        ]
    )
    types = counts.select(F.inline(per_pos))
    names = _header_names(lines)
    return types.join(names, "position").select(
        F.col("position").cast("int"), "column_name", "inferred_type"
    )


def _header_names(lines: DataFrame) -> DataFrame:
    """``(position, column_name)`` from the header of the first file by name."""
    first = headers(lines).agg(F.min_by("header", F.col("file_name")).alias("header"))
    return first.select(F.posexplode(F.split("header", ",", -1)).alias("position", "column_name"))


def positional_fields(lines: DataFrame) -> DataFrame:
    """Lines split on every comma, fields picked by position, as the line-based jobs read them.

    Quotes are ordinary characters, so a quoted comma shifts later pieces;
    lines equal to their file's first line, short lines and lines whose
    numeric pieces do not parse are dropped.
    """
    cleaned = lines.select("line_id", "file_name", strip_carriage_return(F.col("line")).alias("line"))
    body = cleaned.join(headers(lines), "file_name").where(F.col("line") != F.col("header"))
    p = F.split("line", ",", -1)

    def piece(i: int) -> Column:
        return F.get(p, i)

    def strict(i: int, t: str) -> Column:
        return F.when(piece(i).rlike(INTEGER_PATTERN), piece(i).try_cast(t))

    kept = body.where(
        (F.size(p) >= 8)
        & strict(0, "bigint").isNotNull()
        & strict(7, "bigint").isNotNull()
        & strict(4, "int").isNotNull()
        & strict(5, "int").isNotNull()
        & strict(6, "int").isNotNull()
    )
    return kept.select(
        "line_id",
        strict(0, "bigint").alias("review_id"),
        piece(1).alias("product_id"),
        piece(2).alias("user_id"),
        strict(4, "int").alias("helpful_num"),
        strict(5, "int").alias("helpful_den"),
        strict(6, "int").alias("score"),
        strict(7, "bigint").alias("time_s"),
        F.when(F.size(p) >= 10, piece(9)).alias("text_piece"),
    )
