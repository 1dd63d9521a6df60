"""Tables that grow as files arrive: load order, repeated files, stopped loads. Records are made up."""

from __future__ import annotations

import os
from curbtally.plans import jobs, plate_sketches, summons_table
from curbtally.schemas import VIOLATION_COLUMNS
from curbtally.sources.tables import read_violations
from curbtally.sources.text import header_line, scan_text_files
from test_io import lines_df


def violation_line(number, date, plate):
    fields = dict.fromkeys(VIOLATION_COLUMNS, "") | {"summons_number": number, "issue_date": date, "plate_id": plate, "violation_county": "NY"}
    return ",".join(fields.values())


def test_later_files_replace_earlier_records(spark, scratch_dir):
    head = "Summons Number,..."
    files = {
        "a.csv": [head, violation_line("1", "1/5/2015", "OLD"), violation_line("2", "1/5/2015", "TWO"), violation_line("x", "1/5/2015", "BAD")],
        "b.csv": [head, violation_line("01", "2/6/2016", "NEW"), violation_line("3", "01/01/0000", "BAD")],
        "c.csv": [head, violation_line("1", "3/7/2017", "LAST"), violation_line("1", "3/7/2017", "LAST LINE"), violation_line("9" * 20, "3/7/2017", "BAD")],
    }
    expected = {(1, 2017, "LAST LINE", "c.csv", 3, 4), (2, 2015, "TWO", "a.csv", 3, 1)}
    columns = ["summons_number", "issue_year", "plate_id", "src_file", "line_no", "n_records"]
    for order in ("abc", "cba", "bac"):
        state = f"{scratch_dir}/{order}"
        for at, name in enumerate(order):
            arrived = lines_df(spark, {f"{one}.csv": files[f"{one}.csv"] for one in order[: at + 1]})
            assert summons_table.load_summons_files(spark, arrived, state)
        assert not summons_table.load_summons_files(spark, lines_df(spark, files), state)
        assert {tuple(row) for row in summons_table.current_summons(spark, state).select(columns).collect()} == expected
        reasons = [(row["plate_id"], row["reason"]) for row in summons_table.quarantined_records(spark, state).collect()]
        assert sorted(reasons) == [("BAD", "bad_date"), ("BAD", "bad_number"), ("BAD", "bad_number")]
    assert any("issue_year=2017" in folder for folder, _, _ in os.walk(state))


def test_a_stopped_load_is_taken_again(spark, scratch_dir, monkeypatch):
    lines = lines_df(spark, {"a.csv": ["head", violation_line("1", "1/5/2015", "P")]})
    with monkeypatch.context() as stopped:
        stopped.setattr(summons_table, "commit_table", lambda *_: None)
        summons_table.load_summons_files(spark, lines, scratch_dir)
    assert summons_table.current_summons(spark, scratch_dir).count() == 0
    assert summons_table.load_summons_files(spark, lines, scratch_dir)
    assert summons_table.current_summons(spark, scratch_dir).count() == 1


def test_plate_estimates_merge_over_files(spark, data_root, scratch_dir):
    folder = str(data_root / "sf0.01")
    violations, segments = read_violations(spark, folder), jobs.clean_segments(spark, folder)
    files = sorted(row[0] for row in violations.select("src_file").distinct().collect())
    assert plate_sketches.take_plates(spark, segments, violations.where(violations.src_file.isin(files[3:])), scratch_dir)
    assert plate_sketches.take_plates(spark, segments, violations, scratch_dir)
    assert not plate_sketches.take_plates(spark, segments, violations, scratch_dir)
    merged = plate_sketches.distinct_plates_by_street(spark, scratch_dir)
    errors = plate_sketches.plate_estimate_errors(merged, violations, segments).collect()
    assert errors and max(row["error"] for row in errors) < 0.1
    counts = jobs.street_year_counts(spark, folder).collect()
    found = {tuple(row)[:3]: row["n_rows"] for row in merged.collect()}
    assert {key: n for key, n in found.items() if key[2]} == {tuple(row)[:3]: row["n"] for row in counts}
    assert len(errors) == len(found) and sum(n for key, n in found.items() if key[2] is None) == sum(row["n"] for row in counts)


def test_scan_keeps_all_lines_when_cores_change(spark, scratch_dir):
    path = os.path.join(scratch_dir, "lines.csv")
    with open(path, "w") as file:
        file.write("".join(f"line {number}\n" for number in range(1, 50_001)))
    names = ("spark.sql.files.minPartitionNum", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name, None) for name in names}
    try:
        spark.conf.set(names[1], "1")
        spark.conf.set(names[0], "4")
        lines = scan_text_files(spark, path)
        spark.conf.set(names[0], "9")
        rows = lines.collect()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert sorted((row["line_no"], row["line"]) for row in rows) == sorted((number, f"line {number}") for number in range(1, 50_001))
