"""Ready-to-run jobs over a data folder.

Each function takes a session and the folder holding the input tables
(``street_centerline``, ``parking_violations``, ``centerline_csv_lines``,
``violation_csv_lines``, ``segment_issue_dates`` as parquet) and returns a
DataFrame. Jobs that write results put them in a fresh folder under the
session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbtally.operators import geometry, matching, quality, recovery, segments as seg_ops, sessions, significance, trends, violations as vio_ops
from curbtally.plans import incremental, plate_sketches, report, summons_table
from curbtally.session import fresh_path
from curbtally.sources import csv_lines, text
from curbtally.sources.sinks import write_table
from curbtally.sources.tables import (
    read_line_table,
    read_segment_dates,
    read_segments,
    read_violations,
)
from curbtally.streaming import jobs as streams


def _clean(spark, folder, strict=False):
    return vio_ops.clean_violations(read_violations(spark, folder), strict=strict)


def _segs(spark, folder):
    return seg_ops.clean_segments(read_segments(spark, folder))


def _written(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    path = fresh_path(spark, purpose)
    write_table(df, path)
    return spark.read.parquet(path)


# Parsing of single fields.

def extract_issue_year(spark: SparkSession, folder: str) -> DataFrame:
    return vio_ops.issue_years(read_violations(spark, folder))


def map_county_to_borough(spark: SparkSession, folder: str) -> DataFrame:
    return vio_ops.county_boroughs(read_violations(spark, folder))


def normalize_house_number(spark: SparkSession, folder: str) -> DataFrame:
    return vio_ops.house_numbers(read_violations(spark, folder))


def normalize_house_number_strict(spark: SparkSession, folder: str) -> DataFrame:
    return vio_ops.house_numbers(read_violations(spark, folder), strict=True)


def normalize_range_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return seg_ops.bound_values(read_segments(spark, folder))


def normalize_join_keys(spark: SparkSession, folder: str) -> DataFrame:
    return seg_ops.normalize_join_keys(read_segments(spark, folder))


# Projections and filters.

def project_segments(spark: SparkSession, folder: str) -> DataFrame:
    return seg_ops.project_segments(read_segments(spark, folder))


def project_violations(spark: SparkSession, folder: str) -> DataFrame:
    return vio_ops.project_violations(read_violations(spark, folder))


def filter_date_shape(spark: SparkSession, folder: str) -> DataFrame:
    return vio_ops.filter_date_shape(read_violations(spark, folder))


def filter_year_range(spark: SparkSession, folder: str) -> DataFrame:
    return vio_ops.filter_year_range(read_violations(spark, folder))


def filter_known_borough(spark: SparkSession, folder: str) -> DataFrame:
    return vio_ops.filter_known_borough(read_violations(spark, folder))


def filter_numeric_ids(spark: SparkSession, folder: str) -> DataFrame:
    rows = seg_ops.filter_numeric_ids(read_segments(spark, folder))
    return rows.select("src_line", "physicalid", "physical_id")


def clean_violations(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder)


def clean_segments(spark: SparkSession, folder: str) -> DataFrame:
    return _segs(spark, folder)


# Segments.

def dedup_segments(spark: SparkSession, folder: str) -> DataFrame:
    return seg_ops.dedup_segments(read_segments(spark, folder))


def distinct_segment_ids(spark: SparkSession, folder: str) -> DataFrame:
    return seg_ops.distinct_segment_ids(read_segments(spark, folder))


def conflicting_segment_rows(spark: SparkSession, folder: str) -> DataFrame:
    return seg_ops.conflicting_segment_rows(read_segments(spark, folder))


def segment_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, seg_ops.segment_quarantine(read_segments(spark, folder)), "segment_quarantine")


def build_address_index(spark: SparkSession, folder: str) -> DataFrame:
    return matching.build_address_index(_segs(spark, folder))


def address_index_size(spark: SparkSession, folder: str) -> DataFrame:
    return quality.address_index_size(_segs(spark, folder))


# Matching.

def match_parity_range(spark: SparkSession, folder: str) -> DataFrame:
    return matching.match_parity_range(_clean(spark, folder), _segs(spark, folder))


def join_address_range(spark: SparkSession, folder: str) -> DataFrame:
    return matching.join_address_range(_clean(spark, folder), _segs(spark, folder))


def join_address_any_row(spark: SparkSession, folder: str) -> DataFrame:
    strict = vio_ops.clean_violations(read_violations(spark, folder), keep=(), strict=True)
    return matching.join_address_any_row(strict, read_segments(spark, folder))


def assign_segment_ids(spark: SparkSession, folder: str) -> DataFrame:
    return matching.assign_segment_ids(_clean(spark, folder), _segs(spark, folder))


def filter_matched(spark: SparkSession, folder: str) -> DataFrame:
    return matching.filter_matched(assign_segment_ids(spark, folder))


def ambiguous_address_matches(spark: SparkSession, folder: str) -> DataFrame:
    return matching.ambiguous_address_matches(_clean(spark, folder), _segs(spark, folder))


def unmatched_street_keys(spark: SparkSession, folder: str) -> DataFrame:
    return matching.unmatched_street_keys(_clean(spark, folder), _segs(spark, folder))


def street_spelling_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    return matching.street_spelling_suggestions(_clean(spark, folder), _segs(spark, folder))


# Counts and trends from matched dates.

def count_by_segment_year(spark: SparkSession, folder: str) -> DataFrame:
    return trends.count_by_segment_year(read_segment_dates(spark, folder))


def collect_year_series(spark: SparkSession, folder: str) -> DataFrame:
    return trends.collect_year_series(count_by_segment_year(spark, folder))


def zero_fill_years(spark: SparkSession, folder: str) -> DataFrame:
    return trends.zero_fill_years(count_by_segment_year(spark, folder))


def ols_trend(spark: SparkSession, folder: str) -> DataFrame:
    return trends.ols_trend(count_by_segment_year(spark, folder))


def sort_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return trends.sort_by_key(count_by_segment_year(spark, folder))


def join_all_segments(spark: SparkSession, folder: str) -> DataFrame:
    ids = seg_ops.dedup_segments(read_segments(spark, folder))
    return trends.join_all_segments(ids, read_segment_dates(spark, folder))


def matched_dates_trend_report(spark: SparkSession, folder: str) -> DataFrame:
    return trends.matched_dates_report(read_segment_dates(spark, folder)).orderBy("physical_id")


# The report and its variants.

def report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows without writing them."""
    return report.violation_trend_report(read_segments(spark, folder), read_violations(spark, folder))


def violation_trend_report(spark: SparkSession, folder: str) -> DataFrame:
    path = fresh_path(spark, "violation_trend_report")
    return report.write_and_read_back(spark, report_rows(spark, folder), path, mode="overwrite")


def write_report_csv(spark: SparkSession, folder: str) -> DataFrame:
    path = fresh_path(spark, "report_csv")
    return report.write_and_read_back(spark, report_rows(spark, folder), path, mode="overwrite")


def violation_trend_report_v2(spark: SparkSession, folder: str) -> DataFrame:
    path = fresh_path(spark, "violation_trend_report_v2")
    return report.write_and_read_back(spark, report_rows(spark, folder), path, mode="error")


def violation_trend_report_v1(spark: SparkSession, folder: str) -> DataFrame:
    rows = report.violation_trend_report_v1(read_segments(spark, folder), read_violations(spark, folder))
    path = fresh_path(spark, "violation_trend_report_v1")
    return report.write_and_read_back(spark, rows, path, mode="overwrite", single_file=True)


def violation_trend_report_v1_csv(spark: SparkSession, folder: str) -> DataFrame:
    rows = report.report_v1_from_csv_lines(
        read_line_table(spark, folder, "centerline_csv_lines"),
        read_line_table(spark, folder, "violation_csv_lines"),
    )
    path = fresh_path(spark, "violation_trend_report_v1_csv")
    return report.write_and_read_back(spark, rows, path, mode="overwrite", single_file=True)


def violation_trend_report_csv(spark: SparkSession, folder: str) -> DataFrame:
    rows = report.report_from_csv_lines(
        read_line_table(spark, folder, "centerline_csv_lines"),
        read_line_table(spark, folder, "violation_csv_lines"),
    )
    path = fresh_path(spark, "violation_trend_report_csv")
    return report.write_and_read_back(spark, rows, path, mode="overwrite")


def incremental_trend_report(spark: SparkSession, folder: str) -> DataFrame:
    """One run over the folder's violation files into a fresh state folder."""
    state = fresh_path(spark, "incremental_state")
    return incremental.incremental_trend_report(
        spark, read_segments(spark, folder), read_violations(spark, folder), state, f"{state}/report"
    )


# Analyses of the report and of the match.

def top_rising_segments(spark: SparkSession, folder: str) -> DataFrame:
    return trends.top_rising_segments(report_rows(spark, folder))


def segments_without_violations(spark: SparkSession, folder: str) -> DataFrame:
    return trends.segments_without_violations(report_rows(spark, folder))


def street_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    segs = _segs(spark, folder)
    rows = trends.segment_year_rows(_clean(spark, folder), segs)
    return trends.street_year_counts(rows, segs)


def borough_year_trend(spark: SparkSession, folder: str) -> DataFrame:
    return trends.borough_year_trend(_clean(spark, folder), _segs(spark, folder))


def fleet_plate_share(spark: SparkSession, folder: str) -> DataFrame:
    return trends.fleet_plate_share(read_violations(spark, folder), _segs(spark, folder))


def house_number_shapes(spark: SparkSession, folder: str) -> DataFrame:
    return vio_ops.house_number_shapes(read_violations(spark, folder))


def late_file_records(spark: SparkSession, folder: str) -> DataFrame:
    return vio_ops.late_file_records(read_violations(spark, folder))


def match_rate_by_borough_year(spark: SparkSession, folder: str) -> DataFrame:
    return quality.match_rate_by_borough_year(read_violations(spark, folder), _segs(spark, folder))


def violation_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    rows = quality.violation_quarantine(read_violations(spark, folder), _segs(spark, folder))
    return _written(spark, rows, "violation_quarantine")


def repeated_violation_rows(spark: SparkSession, folder: str) -> DataFrame:
    return vio_ops.repeated_violation_rows(read_violations(spark, folder))


def nearest_range_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    return recovery.nearest_range_suggestions(_clean(spark, folder), _segs(spark, folder))


def county_alias_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    return recovery.county_alias_suggestions(read_violations(spark, folder), _segs(spark, folder))


def centerline_update_impact(spark: SparkSession, folder: str) -> DataFrame:
    """The segment table is the old release, the segment file's lines are the new one."""
    new = csv_lines.segment_rows_from_lines(_centerline_lines(spark, folder))
    return recovery.centerline_update_impact(_clean(spark, folder), _segs(spark, folder), seg_ops.clean_segments(new, report.FILE_ORDER))


def segment_week_profile(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.segment_week_profile(read_violations(spark, folder), _segs(spark, folder))


def plate_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.plate_sessions(read_violations(spark, folder))


# Forecasts and significance of the trends.

def trend_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Also writes the mean errors per target year, beside the written rows."""
    rows = _written(spark, significance.trend_forecast_backtest(report_rows(spark, folder)), "forecast_backtest")
    write_table(significance.forecast_errors(rows), fresh_path(spark, "forecast_errors"))
    return rows


def trend_significance(spark: SparkSession, folder: str) -> DataFrame:
    return significance.trend_significance(report_rows(spark, folder), _segs(spark, folder))


# The map.

def segment_map_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Also writes the layer as text, one GeoJSON feature per line."""
    layer = _written(spark, geometry.segment_map_layer(report_rows(spark, folder), read_segments(spark, folder)), "map_layer")
    geometry.geojson_features(layer).write.text(fresh_path(spark, "map_layer_geojson"))
    return layer.drop("parts")


def nearby_segments(spark: SparkSession, folder: str) -> DataFrame:
    return geometry.nearby_segments(read_segments(spark, folder))


def violation_hot_spots(spark: SparkSession, folder: str) -> DataFrame:
    segments = read_segments(spark, folder)
    rows = _written(spark, report_rows(spark, folder), "hot_spot_report")
    return geometry.violation_hot_spots(rows, segments, geometry.nearby_segments(segments))


# Tables that grow as files arrive.

def current_summons_table(spark: SparkSession, folder: str) -> DataFrame:
    """One load of all violation files into a fresh table."""
    state = fresh_path(spark, "summons_table")
    summons_table.load_summons_files(spark, _violation_lines(spark, folder), state)
    return summons_table.current_summons(spark, state)


def distinct_plates_by_street(spark: SparkSession, folder: str) -> DataFrame:
    """One run over all violation files into a fresh state; also writes the measured errors."""
    state = fresh_path(spark, "plate_sketches")
    violations, segs = read_violations(spark, folder), _segs(spark, folder)
    plate_sketches.take_plates(spark, segs, violations, state)
    estimates = plate_sketches.distinct_plates_by_street(spark, state)
    write_table(plate_sketches.plate_estimate_errors(estimates, violations, segs), f"{state}/errors")
    return estimates


# Raw CSV text.

def _violation_lines(spark, folder):
    return read_line_table(spark, folder, "violation_csv_lines")


def _centerline_lines(spark, folder):
    return read_line_table(spark, folder, "centerline_csv_lines")


def drop_header_lines(spark: SparkSession, folder: str) -> DataFrame:
    return text.drop_header_lines(_violation_lines(spark, folder))


def parse_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return csv_lines.parse_csv_lines(text.drop_header_lines(_violation_lines(spark, folder)))


def filter_row_width(spark: SparkSession, folder: str) -> DataFrame:
    return csv_lines.filter_row_width(_violation_lines(spark, folder))


def csv_width_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.csv_width_profile(_violation_lines(spark, folder), _centerline_lines(spark, folder))


def ingest_centerline_csv(spark: SparkSession, folder: str) -> DataFrame:
    rows = csv_lines.ingest_centerline_csv(_centerline_lines(spark, folder))
    return _written(spark, rows, "centerline_rows")


def ingest_violation_csv(spark: SparkSession, folder: str) -> DataFrame:
    rows = csv_lines.ingest_violation_csv(_violation_lines(spark, folder))
    return _written(spark, rows, "violation_rows")


def scan_csv_named(spark: SparkSession, folder: str) -> DataFrame:
    return csv_lines.scan_csv_named(_centerline_lines(spark, folder))


# Streams over the folder's tables.

def streaming_segment_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    state = fresh_path(spark, "stream_segment_year_counts")
    streams.run_segment_year_counts(
        spark, streams.stream_path(folder, "parking_violations"), read_segments(spark, folder), state
    )
    return streams.segment_year_counts_result(spark, state)


def streaming_violation_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    state = fresh_path(spark, "stream_violation_quarantine")
    streams.run_violation_quarantine(
        spark, streams.stream_path(folder, "parking_violations"), read_segments(spark, folder), state
    )
    return streams.quarantine_result(spark, state)


def streaming_csv_line_ingest(spark: SparkSession, folder: str) -> DataFrame:
    state = fresh_path(spark, "stream_csv_line_ingest")
    header = text.header_line(_violation_lines(spark, folder))
    streams.run_csv_line_ingest(spark, streams.stream_path(folder, "violation_csv_lines"), header, state)
    return spark.read.parquet(f"{state}/rows")

