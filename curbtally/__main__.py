"""Command line: ``python -m curbtally <command> OUTPUT ...`` (usually via spark-submit).

Commands:

* ``report OUTPUT --tables FOLDER``: the segment report from parquet tables
  ``street_centerline`` and ``parking_violations`` in FOLDER.
* ``report-csv OUTPUT --segments PATHS --violations PATHS``: the same report
  from raw CSV files; PATHS are files, folders or globs, comma-separated.
* ``report-v1-csv OUTPUT --segments PATHS --violations PATHS``: the oldest
  report from raw CSV files, with segment fields named by each file's header,
  as one file.
* ``incremental OUTPUT --tables FOLDER --state DIR``: take the violation files
  not counted before into the stored counts in DIR and rewrite the report.
* ``quarantine OUTPUT --tables FOLDER``: write every uncounted violation with
  its reason as a parquet table.

Reports are headerless CSV sorted by segment id; earlier output at OUTPUT is
replaced unless ``--no-overwrite`` is given.
"""

from __future__ import annotations

import argparse

from curbtally.operators.quality import violation_quarantine
from curbtally.operators.segments import clean_segments
from curbtally.plans import incremental
from curbtally.plans.report import report_from_csv_lines, report_v1_from_csv_lines, violation_trend_report
from curbtally.session import build_session
from curbtally.sources.sinks import write_report_csv, write_table
from curbtally.sources.tables import list_violation_files, read_segments, read_violations
from curbtally.sources.text import first_file_header, scan_text_files, scan_text_lines


def parse_args(argv=None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="curbtally")
    parser.add_argument("command", choices=["report", "report-csv", "report-v1-csv", "incremental", "quarantine"])
    parser.add_argument("output")
    parser.add_argument("--tables", help="folder of parquet input tables")
    parser.add_argument("--segments", help="segment CSV files, comma-separated")
    parser.add_argument("--violations", help="violation CSV files, comma-separated")
    parser.add_argument("--state", help="folder of stored counts for incremental runs")
    parser.add_argument("--master", help="Spark master for local runs, such as local[8]")
    parser.add_argument("--no-overwrite", action="store_true", help="fail if OUTPUT exists")
    return parser.parse_args(argv)


def run(spark, args: argparse.Namespace) -> None:
    """Run one command in an existing session."""
    mode = "error" if args.no_overwrite else "overwrite"
    if args.command == "report":
        report = violation_trend_report(read_segments(spark, args.tables), read_violations(spark, args.tables))
        write_report_csv(report, args.output, mode=mode)
    elif args.command == "report-csv":
        report = report_from_csv_lines(
            scan_text_files(spark, args.segments), scan_text_lines(spark, args.violations),
            violation_header=first_file_header(spark, args.violations),
        )
        write_report_csv(report, args.output, mode=mode)
    elif args.command == "report-v1-csv":
        report = report_v1_from_csv_lines(
            scan_text_files(spark, args.segments), scan_text_lines(spark, args.violations),
            violation_header=first_file_header(spark, args.violations),
        )
        write_report_csv(report, args.output, mode=mode, single_file=True)
    elif args.command == "incremental":
        incremental.incremental_trend_report(
            spark, read_segments(spark, args.tables), read_violations(spark, args.tables), args.state, args.output,
            listed=list_violation_files(spark, args.tables),
        )
    else:
        rows = violation_quarantine(read_violations(spark, args.tables), clean_segments(read_segments(spark, args.tables)))
        write_table(rows, args.output, mode=mode)


def main(argv=None) -> None:
    args = parse_args(argv)
    spark = build_session(master=args.master)
    try:
        run(spark, args)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
