"""The command line, run inside the test session."""

from __future__ import annotations

import os

from curbtally.__main__ import parse_args, run
from curbtally.plans import jobs
from curbtally.sources.sinks import read_report_csv
from curbtally.sources.tables import read_line_table


def test_report_commands(spark, data_root, scratch_dir):
    folder = str(data_root / "sf0.001")
    out = os.path.join(scratch_dir, "report")
    run(spark, parse_args(["report", out, "--tables", folder]))
    expected = jobs.report_rows(spark, folder).orderBy("physical_id").collect()
    assert read_report_csv(spark, out).collect() == expected

    # The raw-text route over real files: each line table is written out as text files.
    files = {}
    for name in ("centerline_csv_lines", "violation_csv_lines"):
        lines = read_line_table(spark, folder, name)
        target = os.path.join(scratch_dir, name)
        os.makedirs(target)
        for src in sorted(r[0] for r in lines.select("src_file").distinct().collect()):
            rows = lines.where(lines.src_file == src).orderBy("line_no").collect()
            with open(os.path.join(target, src), "w") as f:
                f.write("".join(r["line"] + "\n" for r in rows))
        files[name] = target
    out_csv = os.path.join(scratch_dir, "report_csv")
    run(spark, parse_args(["report-csv", out_csv, "--segments", files["centerline_csv_lines"],
                           "--violations", files["violation_csv_lines"]]))
    expected_csv = jobs.violation_trend_report_csv(spark, folder).collect()
    assert read_report_csv(spark, out_csv).collect() == expected_csv

    out_v1 = os.path.join(scratch_dir, "report_v1")
    run(spark, parse_args(["report-v1-csv", out_v1, "--segments", files["centerline_csv_lines"],
                           "--violations", files["violation_csv_lines"]]))
    assert read_report_csv(spark, out_v1).collect() == jobs.violation_trend_report_v1_csv(spark, folder).orderBy("physical_id").collect()
    (part,) = [name for name in os.listdir(out_v1) if name.startswith("part-")]
    with open(os.path.join(out_v1, part)) as f:
        ids = [int(line.split(",")[0]) for line in f]
    assert ids == sorted(ids)


def test_quarantine_and_incremental_commands(spark, data_root, scratch_dir):
    folder = str(data_root / "sf0.001")
    out = os.path.join(scratch_dir, "quarantine")
    run(spark, parse_args(["quarantine", out, "--tables", folder]))
    assert spark.read.parquet(out).count() == jobs.violation_quarantine(spark, folder).count()
    report = os.path.join(scratch_dir, "inc_report")
    args = parse_args(["incremental", report, "--tables", folder, "--state", os.path.join(scratch_dir, "state")])
    run(spark, args)
    run(spark, args)
    assert read_report_csv(spark, report).collect() == jobs.report_rows(spark, folder).orderBy("physical_id").collect()
