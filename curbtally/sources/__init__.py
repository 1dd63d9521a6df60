"""Reading raw inputs and writing results."""

from curbtally.sources.tables import (
    read_line_table,
    read_segment_dates,
    read_segments,
    read_violations,
    table_path,
)
from curbtally.sources.text import (
    drop_header_lines,
    first_file_header,
    header_line,
    scan_text_files,
    scan_text_lines,
)
from curbtally.sources.csv_lines import (
    filter_row_width,
    ingest_centerline_csv,
    ingest_violation_csv,
    parse_csv_lines,
    scan_csv_named,
    segment_rows_from_lines,
    violation_rows_from_lines,
)
from curbtally.sources.sinks import read_report_csv, write_report_csv, write_table

__all__ = [
    "drop_header_lines",
    "filter_row_width",
    "first_file_header",
    "header_line",
    "ingest_centerline_csv",
    "ingest_violation_csv",
    "parse_csv_lines",
    "read_line_table",
    "read_report_csv",
    "read_segment_dates",
    "read_segments",
    "read_violations",
    "scan_csv_named",
    "scan_text_files",
    "scan_text_lines",
    "segment_rows_from_lines",
    "table_path",
    "violation_rows_from_lines",
    "write_report_csv",
    "write_table",
]
