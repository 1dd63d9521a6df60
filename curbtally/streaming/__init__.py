"""Structured Streaming jobs over arriving violation records and CSV lines.

Each job keeps its progress in a checkpoint folder and writes its output so
that a restarted batch replaces, never repeats, what the interrupted one
wrote: file sinks commit through their own log, and ``foreachBatch`` sinks
write one folder per batch id.
"""

from curbtally.streaming.jobs import (
    quarantine_result,
    run_csv_line_ingest,
    run_segment_year_counts,
    run_violation_quarantine,
    segment_year_counts_result,
    stream_path,
)

__all__ = [
    "quarantine_result",
    "run_csv_line_ingest",
    "run_segment_year_counts",
    "run_violation_quarantine",
    "segment_year_counts_result",
    "stream_path",
]
