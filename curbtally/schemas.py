"""Column names, field positions, declared schemas and fixed lookup values.

Every raw input is text: segment and violation files are CSV, and the tables
that stand for them keep each field as a string. Parsing happens in
``curbtally.functions`` so the raw values stay available for quarantine tables.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Calendar years the report covers, inclusive.
REPORT_YEARS: tuple[int, ...] = (2015, 2016, 2017, 2018, 2019)

# Violation county codes and the borough code each one stands for.
# Matching is exact: case matters and nothing is trimmed.
COUNTY_ALIASES: dict[int, tuple[str, ...]] = {
    1: ("NEW Y", "NEWY", "NY", "MH", "MAN"),
    2: ("BRONX", "BX"),
    3: ("KINGS", "KING", "K"),
    4: ("QUEEN", "QU", "Q"),
    5: ("R",),
}

# Minimum number of CSV fields a line needs to carry the used fields.
MIN_SEGMENT_FIELDS = 30
MIN_VIOLATION_FIELDS = 25

# Zero-based positions of the used fields in a segment CSV line.
SEGMENT_FIELD_POSITIONS: dict[str, int] = {
    "physicalid": 0,
    "l_low_hn": 2,
    "l_high_hn": 3,
    "r_low_hn": 4,
    "r_high_hn": 5,
    "st_label": 10,
    "borocode": 13,
    "full_stree": 28,
}

# Zero-based positions of the used fields in a violation CSV line.
VIOLATION_FIELD_POSITIONS: dict[str, int] = {
    "issue_date": 4,
    "violation_county": 21,
    "house_number": 23,
    "street_name": 24,
}

SEGMENT_USED_FIELDS: tuple[str, ...] = tuple(SEGMENT_FIELD_POSITIONS)
VIOLATION_USED_FIELDS: tuple[str, ...] = tuple(VIOLATION_FIELD_POSITIONS)

# Header names of the segment file for the used fields, as the oldest job
# looked them up.
SEGMENT_HEADER_NAMES: tuple[str, ...] = (
    "PHYSICALID", "L_LOW_HN", "L_HIGH_HN", "R_LOW_HN", "R_HIGH_HN",
    "ST_LABEL", "BOROCODE", "FULL_STREE",
)

# The 33 fields of a segment file line, in file order.
SEGMENT_COLUMNS: tuple[str, ...] = (
    "physicalid", "the_geom", "l_low_hn", "l_high_hn", "r_low_hn", "r_high_hn",
    "l_zip", "r_zip", "l_blkfc_id", "r_blkfc_id", "st_label", "status",
    "bike_lane", "borocode", "st_width", "created", "modified", "trafdir",
    "rw_type", "frm_lvl_co", "to_lvl_co", "snow_pri", "pre_modifi",
    "pre_direct", "pre_type", "post_type", "post_direc", "post_modif",
    "full_stree", "st_name", "bike_trafd", "segment_ty", "shape_leng",
)

# The 43 fields of a violation file line, in file order.
VIOLATION_COLUMNS: tuple[str, ...] = (
    "summons_number", "plate_id", "registration_state", "plate_type",
    "issue_date", "violation_code", "vehicle_body_type", "vehicle_make",
    "issuing_agency", "street_code1", "street_code2", "street_code3",
    "vehicle_expiration_date", "violation_location", "violation_precinct",
    "issuer_precinct", "issuer_code", "issuer_command", "issuer_squad",
    "violation_time", "time_first_observed", "violation_county",
    "violation_in_front_of_or_opposite", "house_number", "street_name",
    "intersecting_street", "date_first_observed", "law_section",
    "sub_division", "violation_legal_code", "days_parking_in_effect",
    "from_hours_in_effect", "to_hours_in_effect", "vehicle_color",
    "unregistered_vehicle", "vehicle_year", "meter_number", "feet_from_curb",
    "violation_post_code", "violation_description",
    "no_standing_or_stopping_violation", "hydrant_violation",
    "double_parking_violation",
)


def _text_schema(names, extra=()) -> T.StructType:
    fields = [T.StructField(n, T.StringType(), True) for n in names]
    fields.extend(extra)
    return T.StructType(fields)


# Segment table: every CSV field as text, plus the file line it came from.
SEGMENT_TABLE_SCHEMA = _text_schema(
    SEGMENT_COLUMNS, [T.StructField("src_line", T.LongType(), True)]
)

# Violation table: every CSV field as text, plus the file it came from.
VIOLATION_TABLE_SCHEMA = _text_schema(
    VIOLATION_COLUMNS, [T.StructField("src_file", T.StringType(), True)]
)

# A raw text file as a table: one row per line.
LINE_TABLE_SCHEMA = T.StructType([
    T.StructField("src_file", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])

# Violations already assigned to a segment.
SEGMENT_DATE_SCHEMA = T.StructType([
    T.StructField("physical_id", T.LongType(), True),
    T.StructField("issue_date", T.StringType(), True),
])


def year_column(year: int) -> str:
    return f"count_{year}"


# The report: one row per segment, its yearly counts and the trend slope.
REPORT_SCHEMA = T.StructType(
    [T.StructField("physical_id", T.LongType(), True)]
    + [T.StructField(year_column(y), T.LongType(), True) for y in REPORT_YEARS]
    + [T.StructField("ols_coef", T.DoubleType(), True)]
)
