"""Text files, CSV lines and the report writer.

Every street name, number, date and line here is made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from builders import seg, segments_df, vio, violations_df
from curbtally.plans.report import report_from_csv_lines, violation_trend_report, write_and_read_back
from curbtally.schemas import LINE_TABLE_SCHEMA, VIOLATION_COLUMNS
from curbtally.sources.csv_lines import (
    filter_row_width,
    parse_csv_lines,
    scan_csv_named,
    segment_rows_from_lines,
    violation_rows_from_lines,
)
from curbtally.sources.sinks import read_report_csv, write_report_csv
from curbtally.sources.text import drop_header_lines, header_line, scan_text_files


def lines_df(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LINE_TABLE_SCHEMA)


def test_scan_text_files_numbers_lines_across_splits(spark, scratch_dir):
    a = os.path.join(scratch_dir, "a.csv")
    b = os.path.join(scratch_dir, "b.csv")
    with open(a, "w") as f:
        f.write("\n".join(f"line {i}" for i in range(1, 3001)) + "\n")
    with open(b, "w") as f:
        f.write("head\n\nlast\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = scan_text_files(spark, f"{a},{b},{a}").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    a_rows = sorted((r["line_no"], r["line"]) for r in rows if r["src_file"] == "a.csv")
    assert a_rows == sorted([(i, f"line {i}") for i in range(1, 3001)] * 2)
    assert sorted((r["line_no"], r["line"]) for r in rows if r["src_file"] == "b.csv") == [
        (1, "head"), (2, ""), (3, "last")]


def test_scan_text_files_numbers_lines_across_the_parts_of_a_folder(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "lines.csv")
    os.makedirs(folder)
    for part, lines in enumerate((["a", "b"], [], ["c"], ["d", "e"])):
        with open(os.path.join(folder, f"part [{part}]"), "w") as f:
            f.write("".join(line + "\n" for line in lines))
    # The last path lies in the folder that the first one covers.
    rows = scan_text_files(spark, [f"{scratch_dir}/*", f"{scratch_dir}/*/part*3*"], name_by="folder").collect()
    assert {row["src_file"] for row in rows} == {"lines.csv"}
    assert sorted((row["line_no"], row["line"]) for row in rows) == [
        (1, "a"), (2, "b"), (3, "c"), (4, "d"), (4, "d"), (5, "e"), (5, "e")]


def test_header_dropped_wherever_it_stands(spark):
    lines = lines_df(spark, {
        "b.csv": ["H,X", "1,2", "H,X", "h,x", ""],
        "a.csv": ["H,X", "3,4"],
    })
    assert header_line(lines) == "H,X"
    kept = sorted((r["src_file"], r["line_no"]) for r in drop_header_lines(lines).collect())
    assert kept == [("a.csv", 2), ("b.csv", 2), ("b.csv", 4), ("b.csv", 5)]


def test_parse_and_width(spark):
    lines = lines_df(spark, {"v.csv": ['a,"b,c",', "", "x"]})
    parsed = {r["line_no"]: (r["n_fields"], list(r["fields"])) for r in parse_csv_lines(lines).collect()}
    assert parsed == {1: (3, ["a", "b,c", ""]), 2: (0, []), 3: (1, ["x"])}
    assert [r["line_no"] for r in filter_row_width(lines, 2).collect()] == [1]


def test_violation_lines_need_25_fields(spark):
    header = ",".join(f"h{i}" for i in range(43))
    full = ["0"] * 43
    full[4], full[21], full[23], full[24] = "01/02/2016", "NY", "", '"OAK, ST"'
    cut24, cut25 = ",".join(["1"] * 24), ",".join(["2"] * 25)
    lines = lines_df(spark, {"v.csv": [header, ",".join(full), cut24, cut25, header, ",".join(full) + ","]})
    rows = {r["line_no"]: tuple(r[2:]) for r in violation_rows_from_lines(lines).collect()}
    assert rows == {2: ("01/02/2016", "NY", "", "OAK, ST"), 4: ("2", "2", "2", "2"),
                    6: ("01/02/2016", "NY", "", "OAK, ST")}
    every = violation_rows_from_lines(lines, fields=VIOLATION_COLUMNS).where(F.col("line_no") == 4).collect()[0]
    assert every["summons_number"] == "2" and every["double_parking_violation"] is None


def test_scan_csv_named(spark):
    names = ["PHYSICALID", "the_geom", "L_LOW_HN", "L_HIGH_HN", "R_LOW_HN", "R_HIGH_HN"]
    lines = lines_df(spark, {"s.csv": [",".join(names), '7,"LINE (1 2, 3 4)",1,9,2', "", ",".join(names)]})
    rows = {r["line_no"]: tuple(r[1:]) for r in scan_csv_named(lines).collect()}
    assert rows == {2: ("7", "1", "9", "2", None, None, None, None),
                    4: ("PHYSICALID", "L_LOW_HN", "L_HIGH_HN", "R_LOW_HN", "R_HIGH_HN", None, None, None)}


def segment_line(pid, l_low, l_high, r_low, r_high, label, boro, full):
    fields = [""] * 33
    fields[0], fields[1] = pid, '"MULTILINESTRING ((-73.9 40.8, -73.8 40.7))"'
    fields[2], fields[3], fields[4], fields[5] = l_low, l_high, r_low, r_high
    fields[10], fields[13], fields[28] = label, boro, full
    return ",".join(fields)


def violation_line(date, county, number, street):
    fields = ["x"] * 43
    fields[4], fields[21], fields[23], fields[24] = date, county, number, street
    return ",".join(fields)


def test_report_from_raw_text_equals_report_from_rows(spark):
    seg_header = ",".join(f"S{i}" for i in range(33))
    vio_header = ",".join(f"V{i}" for i in range(43))
    seg_lines = lines_df(spark, {
        "seg_2.csv": [seg_header, segment_line("2", "101", "199", "100", "198", "OAK ST", "1", "OAK STREET")],
        "seg_1.csv": [seg_header, segment_line("1", "1", "99", "2", "98", "OAK ST", "1", "OAK ST"),
                      seg_header, "1,2,3", segment_line("2", "1", "99", "2", "98", "OAK ST", "1", "OAK ST")],
    })
    vio_lines = lines_df(spark, {"v.csv": [
        vio_header, violation_line("01/05/2016", "NY", "10", "OAK ST"),
        violation_line("01/05/2017", "NY", "110", "oak street"), "", vio_header,
        violation_line("01/05/2017", "NY", "", "OAK ST")]})
    from_text = {r["physical_id"]: tuple(r[1:]) for r in report_from_csv_lines(seg_lines, vio_lines).collect()}
    # seg_1.csv comes first in file order, so its row for id 2 is the one kept.
    assert from_text == {1: (0, 1, 0, 0, 0, 0.0), 2: (0, 0, 0, 0, 0, 0.0)}
    rows = segment_rows_from_lines(seg_lines).collect()
    assert sorted((r["src_file"], r["line_no"]) for r in rows) == [("seg_1.csv", 2), ("seg_1.csv", 5), ("seg_2.csv", 2)]


def test_write_modes(spark, scratch_dir):
    segs = segments_df(spark, [seg("2", 1, "OAK ST", "1"), seg("10", 2, "OAK ST", "1"), seg("9", 3, "ELM", "1")])
    vios = violations_df(spark, [vio("01/05/2016", "NY", "10", "OAK ST")])
    report = violation_trend_report(segs, vios)
    path = os.path.join(scratch_dir, "report")
    back = write_and_read_back(spark, report, path)
    assert [r["physical_id"] for r in back.collect()] == [2, 9, 10]
    assert back.collect() == report.orderBy("physical_id").collect()
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.startswith("part-"))
    assert text.splitlines()[0] == "2,0,1,0,0,0,0.0"
    write_report_csv(report.where(F.col("physical_id") == 9), path, mode="overwrite")
    assert [r["physical_id"] for r in read_report_csv(spark, path).collect()] == [9]
    with pytest.raises(AnalysisException):
        write_report_csv(report, path, mode="error")
    assert [r["physical_id"] for r in read_report_csv(spark, path).collect()] == [9]


def test_named_fields_follow_each_file(spark):
    lines = lines_df(spark, {
        "b.csv": ["BOROCODE,PHYSICALID", "3,22", "1"],
        "a.csv": ["PHYSICALID,X,BOROCODE", "11,,2"],
    })
    rows = sorted((r["line_no"], r["physicalid"] or "", r["borocode"]) for r in scan_csv_named(lines).collect())
    assert rows == [(2, "11", "2"), (2, "22", "3"), (3, "", "1")]
    assert scan_csv_named(lines, "a.csv").count() == 1


def test_single_file_report_is_sorted(spark, scratch_dir):
    report = spark.range(0, 500, 1, 16).selectExpr(
        "(id * 7919) % 1000 as physical_id", *[f"0L as count_{y}" for y in range(2015, 2020)], "0.0D as ols_coef")
    path = os.path.join(scratch_dir, "one")
    write_report_csv(report, path, single_file=True)
    parts = [name for name in os.listdir(path) if name.startswith("part-")]
    assert len(parts) == 1
    ids = [int(line.split(",")[0]) for line in open(os.path.join(path, parts[0]))]
    assert len(ids) == 500 and ids == sorted(ids)
