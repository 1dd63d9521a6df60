"""Small raw tables built by the tests: segment rows and violation records.

All names, numbers and dates are made up for the tests.
"""

from __future__ import annotations

from curbtally.schemas import SEGMENT_TABLE_SCHEMA, VIOLATION_TABLE_SCHEMA


def segments_df(spark, rows):
    """rows: dicts with physicalid, bounds, st_label, borocode, full_stree, src_line."""
    names = SEGMENT_TABLE_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SEGMENT_TABLE_SCHEMA)


def violations_df(spark, rows):
    """rows: dicts with issue_date, violation_county, house_number, street_name and more."""
    names = VIOLATION_TABLE_SCHEMA.fieldNames()
    filled = []
    for i, r in enumerate(rows):
        r = {"summons_number": str(1000 + i), "src_file": "file_a.csv", **r}
        filled.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(filled, VIOLATION_TABLE_SCHEMA)


def seg(pid, line, street, boro, l_low="1", l_high="99", r_low="2", r_high="98", full=None):
    return {"physicalid": pid, "src_line": line, "st_label": street, "full_stree": full or street,
            "borocode": boro, "l_low_hn": l_low, "l_high_hn": l_high, "r_low_hn": r_low, "r_high_hn": r_high}


def vio(date, county, number, street, **extra):
    return {"issue_date": date, "violation_county": county, "house_number": number, "street_name": street, **extra}
