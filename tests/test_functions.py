"""Field parsers on hand-made values, including the odd ones.

Every street name, number, date and line here is made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import segments_df, vio, violations_df
from curbtally.functions.parsing import clock_hour, clock_minutes
from curbtally.operators.quality import violation_quarantine
from curbtally.operators.segments import clean_segments
from curbtally.operators.trends import count_by_segment_year
from curbtally.operators.violations import issue_years
from curbtally.schemas import SEGMENT_DATE_SCHEMA
from curbtally.functions import (
    borough_code,
    borough_int,
    csv_fields,
    house_number,
    house_number_strict,
    issue_year,
    numeric_id,
    range_bound,
    street_key,
)


def apply(spark, fn, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_issue_year(spark):
    values = ["1/5/2015", "01/05/2015", "02/29/2016", "12/31/2019",
              "02/29/2015", "13/45/2015", "01/05/15", "2015-01-05", "06/14/2017 12:00:00 AM",
              "", " 01/05/2015", "001/05/2015", "04/31/2017", "02/29/1900", "02/29/2000", None]
    assert apply(spark, issue_year, values) == [
        2015, 2015, 2016, 2019, None, None, None, None, None, None, None, None, None, None, 2000, None]


def test_county_aliases(spark):
    known = {"NEW Y": 1, "NEWY": 1, "NY": 1, "MH": 1, "MAN": 1, "BRONX": 2, "BX": 2,
             "KINGS": 3, "KING": 3, "K": 3, "QUEEN": 4, "QU": 4, "Q": 4, "R": 5}
    unknown = ["ny", " K", "BK ", "BK", "MN", "QN", "ST", "", "nan", None]
    values = list(known) + unknown
    assert apply(spark, borough_code, values) == list(known.values()) + [None] * len(unknown)


def test_house_number(spark):
    values = ["187-09", "70 23", "007", "-5", "+12", "", " 187", "00", "1-23", "123",
              "123A", "W", "-", " ", "12.5", "12 1/2", "1_2", "12e3", "１２３",
              "99999999999999999999", "+-1", "++1", None]
    assert apply(spark, house_number, values) == [
        18709, 7023, 7, 5, 12, 0, 187, 0, 123, 123,
        None, None, None, None, None, None, None, None, None, None, 1, None, 0]


def test_house_number_strict(spark):
    values = ["187-09", "187", "-5", "007", "0", "", "70 23", "12-3A", "W", "-", " 187", "+12", None]
    assert apply(spark, house_number_strict, values) == [
        18709, 187, 5, 7, 0, None, None, None, None, None, None, None, None]


def test_range_bound(spark):
    values = ["215-001", "215-01", "215-000", "1-098", "1-100", "12-05", "317", "", "ABC", "1-0-0", None]
    assert apply(spark, range_bound, values) == [21501, 2151, 21500, 198, 1100, 125, 317, 0, None, 1, 0]


@pytest.mark.parametrize("end", ["\n", "\r", "\u2028", "\u00a0", "\u2003"])
def test_trailing_breaks_and_unicode_spaces(spark, end):
    assert apply(spark, house_number, [f"70{end}23", f"187{end}"]) == [7023, 187]
    for parse in (house_number_strict, range_bound, numeric_id, borough_int):
        assert apply(spark, parse, [f"12{end}"]) == [None]
    assert apply(spark, issue_year, [f"1/5/2015{end}"]) == [None]


def test_numeric_id_and_street_key(spark):
    assert apply(spark, numeric_id, ["007", "7", " 7", "7a", "PHYSICALID", "", "-7"]) == [
        7, 7, None, None, None, None, None]
    assert apply(spark, street_key, ["BELLEVUÉ PL", "W 10 ST ", None]) == ["bellevué pl", "w 10 st ", None]


@pytest.mark.parametrize("line, fields", [
    ("a,,b", ["a", "", "b"]),
    ("a,", ["a", ""]),
    ("", []),
    (",a", ["", "a"]),
    (",", ["", ""]),
    ('"he said ""hi"", ok",x', ['he said "hi", ok', "x"]),
    ('"abc\\",d', ["abc\\", "d"]),
    ('"",z', ["", "z"]),
    ('"x,y",,"z""",', ["x,y", "", 'z"', ""]),
    ('x"y,z', ['x"y', "z"]),
])
def test_csv_fields(spark, line, fields):
    assert apply(spark, csv_fields, [line])[0] == fields


def test_csv_fields_long_quoted_value(spark):
    geometry = '"MULTILINESTRING ((' + ", ".join(f"-73.9{i:04d} 40.8{i:04d}" for i in range(400)) + '))"'
    line = "17," + geometry + ",3"
    out = apply(spark, csv_fields, [line])[0]
    assert out[0] == "17" and out[2] == "3" and out[1].startswith("MULTILINESTRING") and len(out) == 3


def test_house_number_shapes(spark):
    from builders import vio, violations_df
    from curbtally.operators.violations import house_number_shapes

    values = ["12A", "12A", "12 1/2", "12.5", "W", "OPP", "-", " ", "１２３", "99999999999999999999",
              "12e3", "187", "", None]
    rows = violations_df(spark, [vio("01/02/2016", "NY", v, "OAK ST") for v in values])
    got = {r["shape"]: (r["n_rows"], r["n_values"], r["example"]) for r in house_number_shapes(rows).collect()}
    assert got == {
        "letter_suffix": (2, 1, "12A"), "fraction": (1, 1, "12 1/2"), "decimal": (1, 1, "12.5"),
        "letters_only": (2, 2, "OPP"), "signs_or_spaces": (2, 2, " "), "non_ascii": (1, 1, "１２３"),
        "overflow": (1, 1, "99999999999999999999"), "other": (1, 1, "12e3"),
    }


def test_year_0000_is_no_year_anywhere(spark):
    violations = violations_df(spark, [vio("01/01/0000", "NY", "12", "A ST"), vio("1/2/0001", "NY", "12", "A ST")])
    assert {tuple(row) for row in issue_years(violations).collect()} == {("01/01/0000", None), ("1/2/0001", 1)}
    reasons = violation_quarantine(violations, clean_segments(segments_df(spark, []))).collect()
    assert {(row["issue_date"], row["reason"]) for row in reasons} == {("01/01/0000", "bad_date"), ("1/2/0001", "year_out_of_range")}
    dates = spark.createDataFrame([(7, "01/01/0000"), (7, "01/01/2015")], SEGMENT_DATE_SCHEMA)
    assert [tuple(row) for row in count_by_segment_year(dates).collect()] == [(7, 2015, 1)]


def test_clock_times(spark):
    times = {"1205A": (0, 5), "0005A": (0, 5), "0845A": (8, 525), "1230P": (12, 750), "0845P": (20, 1245), "0000P": (12, 720),
             "1530P": (None, None), "": (None, None), None: (None, None), "0860A": (None, None), "0845p": (None, None), "0845A\n": (None, None)}
    df = spark.createDataFrame([(text,) for text in times], "t string")
    assert {row["t"]: (row[1], row[2]) for row in df.select("t", clock_hour("t"), clock_minutes("t")).collect()} == times
