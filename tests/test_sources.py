"""CSV line tables, CSV round trips and text exports."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from revlens import schema
from revlens.plans import files
from revlens.sources import csv_records
from revlens.sources.files import read_csv, write_csv
from revlens.sources.tables import read_lines, read_prepared
from tests.csv_reference import parse_files

HEADER = schema.CSV_HEADER

# Made-up export lines for the test: a repeated header, carriage returns, a
# quoted comma, doubled quotes, a field spanning lines, a short record, bad
# numbers, blank lines, an all-digit product and a user id starting with '#'.
ODD_FILE = [
    HEADER + "\r",
    '1,P001,U1,"Smith, Ann",1,2,5,1303862400,Nice,"said ""hi"", then\r',
    'left"\r',
    "2,0012345678,#U2,Bo,0,0,4,1325374200,,\r",
    "",
    HEADER,
    "3,P003,U3,Cy,,,five,1303862400,s,t",
    "4,P004,U4,Di,1,1,5,2011-04-27,s,t",
    "5,P005,U5,Ed,1,1,5",
    '6,P006,U6,Fay,0,1,3,1303862400,s,"open quote runs',
    "7,P007,U7,Gus,0,1,3,1303862400,s,inside",
]


def lines_df(spark, files_lines):
    rows, line_id = [], 0
    for name, lines in files_lines.items():
        for no, line in enumerate(lines, start=1):
            line_id += 1
            rows.append((line_id, name, no, line))
    return spark.createDataFrame(rows, schema.LINES)


@pytest.mark.parametrize("chunk", [2, 3, 1 << 16])
def test_parser_matches_state_machine_on_made_up_file(spark, chunk, monkeypatch):
    monkeypatch.setattr(csv_records, "CHUNK_LINES", chunk)
    lines = lines_df(spark, {"a.csv": ODD_FILE, "b.csv": ODD_FILE[:4]})
    valid, bad = csv_records.parse(lines)
    want_valid, want_bad = parse_files((r.file_name, r.line_no, r.line) for r in lines.collect())
    assert sorted(tuple(r) for r in valid.collect()) == sorted(want_valid)
    assert sorted(tuple(r) for r in bad.collect()) == sorted(want_bad)
    got = {(r.file_name, r.line_no): r for r in valid.collect()}
    assert got[("a.csv", 2)].review_text == 'said "hi", then\nleft'
    assert got[("a.csv", 2)].profile_name == "Smith, Ann"
    assert got[("a.csv", 4)].user_id == "#U2" and got[("a.csv", 4)].summary is None
    reasons = {(r.line_no, r.reason) for r in bad.collect() if r.file_name == "a.csv"}
    assert reasons == {(7, "bad_number"), (8, "bad_number"), (9, "field_count")}
    # The unclosed quote on line 10 runs to the end of the file.
    assert got[("a.csv", 10)].review_text.endswith("\n7,P007,U7,Gus,0,1,3,1303862400,s,inside")


@pytest.mark.parametrize("scale,chunk", [("sf0.01", 1 << 16), ("odd", 5), ("sf0.1", 1 << 16)])
def test_parser_matches_state_machine_on_tables(spark, data_root, scale, chunk, monkeypatch):
    monkeypatch.setattr(csv_records, "CHUNK_LINES", chunk)
    lines = read_lines(spark, os.path.join(data_root, scale))
    valid, bad = csv_records.parse(lines)
    want_valid, want_bad = parse_files((r.file_name, r.line_no, r.line) for r in lines.collect())
    assert sorted(tuple(r) for r in valid.collect()) == sorted(want_valid)
    assert sorted(tuple(r) for r in bad.collect()) == sorted(want_bad)


def test_inferred_types(spark):
    lines = lines_df(spark, {"a.csv": ODD_FILE})
    got = {r.column_name: r.inferred_type for r in csv_records.inferred_types(lines).collect()}
    assert got["Id"] == "INT" and got["Score"] == "STRING" and got["Time"] == "STRING"
    assert got["HelpfulnessNumerator"] == "INT" and got["Text"] == "STRING"
    assert list(got) == HEADER.split(",") or set(got) == set(HEADER.split(","))


def test_positional_fields_shift_on_quoted_commas(spark):
    lines = lines_df(spark, {"a.csv": ODD_FILE})
    got = {r.line_id: r for r in csv_records.positional_fields(lines).collect()}
    # Line 2 has a quoted comma in the name, so pieces after it shift and it is dropped.
    assert 2 not in got
    assert got[4].product_id == "0012345678" and got[4].text_piece == ""


def test_prepared_csv_round_trip(spark, data_root, tmp_path):
    reviews = read_prepared(spark, os.path.join(data_root, "odd"))
    out = write_csv(reviews, str(tmp_path / "prepared"))
    back = read_csv(spark, out, schema.PREPARED)
    assert back.exceptAll(reviews).count() == 0 and reviews.exceptAll(back).count() == 0


def test_csv_keeps_empty_apart_from_null(spark, tmp_path):
    # Made-up texts: NULL, empty, spaces, quotes and a line break.
    df = spark.createDataFrame(
        [(1, None), (2, ""), (3, ' a,"b"\nc '), (4, "\\N")], "id int, t string"
    )
    out = write_csv(df, str(tmp_path / "t"))
    back = read_csv(spark, out, df.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_export_lines_are_ordered(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    lines = [r.line for r in files.export_appreciation_text(spark, folder).collect()]
    values = [float(line.split("\t")[1]) for line in lines]
    assert values == sorted(values, reverse=True)
    assert all(len(line.split("\t")[1].split(".")[1]) == 6 for line in lines)


def test_delimited_nulls(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    lines = files.export_top_words_delimited(spark, folder).where(F.col("line").contains("\\N"))
    assert all(line.line.endswith("\\N,\\N") for line in lines.collect())
