"""Segment lines on the map: parsing, lengths, bounds, GeoJSON and neighbours.

A segment's line is the text ``MULTILINESTRING ((lon lat, ...), ...)`` of its
first row in the segment file. Any other text, and NULL, is no line. Segments
are a dimension, so the shuffles here are small; the neighbour search still
joins pieces by map cell and never pairs all segments.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbtally.operators.segments import filter_numeric_ids
from curbtally.operators.trends import COUNT_COLUMNS
from curbtally.session import shared_dir

EARTH_RADIUS_M = 6_371_008.8
#: Latitude at which the flat map used for neighbour distances is true to scale.
MAP_LATITUDE = 40.7
#: Distances below this count as touching.
TOUCHING_M = 0.01

_NUMBER = r"[+-]?[0-9]++(?:\.[0-9]*+)?+"
_POINT = rf"\x20*+{_NUMBER}\x20++{_NUMBER}\x20*+"
_PART = rf"\({_POINT}(?:,{_POINT})*+\)"
_LINE = rf"^MULTILINESTRING\x20*+\(\x20*+{_PART}(?:\x20*+,\x20*+{_PART})*+\x20*+\)\z"


def line_parts(text) -> Column:
    """The parts of a line, each an array of ``(lon, lat)`` in degrees; NULL if the text is no line."""
    text = F.col(text) if isinstance(text, str) else text

    def point(pair: Column) -> Column:
        pair = F.trim(pair)
        return F.struct(
            F.substring_index(pair, " ", 1).cast("double").alias("lon"),
            F.substring_index(pair, " ", -1).cast("double").alias("lat"),
        )

    parts = F.regexp_extract_all(text, F.lit(r"\(([^()]++)\)"), F.lit(1))
    return F.when(text.rlike(_LINE), F.transform(parts, lambda part: F.transform(F.split(part, ","), point)))


def segment_lines(segments: DataFrame) -> DataFrame:
    """``physical_id, parts`` for every segment id, from the first row in file order."""
    first = filter_numeric_ids(segments).groupBy("physical_id").agg(F.min_by("the_geom", "src_line").alias("the_geom"))
    return first.select("physical_id", line_parts("the_geom").alias("parts"))


def line_pieces(parts: Column) -> Column:
    """The straight pieces between consecutive points of each part; a part of one point is one piece."""

    def of_part(part: Column) -> Column:
        starts = F.slice(part, F.lit(1), F.greatest(F.size(part) - 1, F.lit(1)))
        return F.transform(starts, lambda start, at: F.struct(start.alias("a"), F.coalesce(F.get(part, at + 1), start).alias("b")))

    return F.flatten(F.transform(parts, of_part))


def great_circle_m(a: Column, b: Column) -> Column:
    """Metres between two ``(lon, lat)`` points on a sphere; the order of the points doesn't matter."""
    half = lambda name: F.sin(F.radians(F.abs(a[name] - b[name])) / 2)
    chord = half("lat") * half("lat") + F.cos(F.radians(a["lat"])) * F.cos(F.radians(b["lat"])) * half("lon") * half("lon")
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def line_length_m(parts: Column) -> Column:
    """Length of all parts. Pieces are added by size, so a reversed line has exactly the same length."""
    lengths = F.array_sort(F.transform(line_pieces(parts), lambda piece: great_circle_m(piece["a"], piece["b"])))
    return F.aggregate(lengths, F.lit(0.0), lambda total, one: total + one)


def segment_map_layer(report: DataFrame, segments: DataFrame) -> DataFrame:
    """Report rows with their line, its length and bounds, and violations per kilometre.

    Segments without a line keep their row, with NULL length and bounds.
    """
    joined = report.join(segment_lines(segments), "physical_id", "left")
    every = lambda name: F.transform(F.flatten("parts"), lambda point: point[name])
    measured = joined.select(
        "physical_id", "parts", line_length_m(F.col("parts")).alias("length_m"),
        *[F.array_min(every(name)).alias(f"min_{name}") for name in ("lon", "lat")],
        *[F.array_max(every(name)).alias(f"max_{name}") for name in ("lon", "lat")],
        sum(F.col(name) for name in COUNT_COLUMNS).alias("total"), "ols_coef",
    )
    kilometres = F.col("length_m") / 1000
    per_km = F.when(kilometres > 0, F.col("total") / kilometres)
    return measured.select(
        "physical_id", "length_m", "min_lon", "min_lat", "max_lon", "max_lat", "total", per_km.alias("per_km"), "ols_coef", "parts"
    )


def geojson_features(layer: DataFrame) -> DataFrame:
    """One GeoJSON feature per row of a map layer, as text in the column ``value``."""
    coordinates = F.transform("parts", lambda part: F.transform(part, lambda point: F.array(point["lon"], point["lat"])))
    geometry = F.when(F.col("parts").isNotNull(), F.struct(F.lit("MultiLineString").alias("type"), coordinates.alias("coordinates")))
    feature = F.struct(
        F.lit("Feature").alias("type"),
        geometry.alias("geometry"),
        F.struct("physical_id", "total", "per_km", "ols_coef").alias("properties"),
    )
    return layer.select(F.to_json(feature, {"ignoreNullFields": "false"}).alias("value"))


def _flat_pieces(segments: DataFrame, longest: float) -> DataFrame:
    """Pieces of all lines in metres on a flat map, cut so that none is longer than ``longest``.

    The ends of a piece are put in a fixed order, so reversing a line changes nothing.
    """
    x_scale = EARTH_RADIUS_M * math.cos(math.radians(MAP_LATITUDE))
    flat = lambda end: F.struct((F.radians(end["lon"]) * x_scale).alias("x"), (F.radians(end["lat"]) * EARTH_RADIUS_M).alias("y"))
    lines = segment_lines(segments).where(F.col("parts").isNotNull())
    pieces = lines.select("physical_id", F.explode(line_pieces(F.col("parts"))).alias("piece"))
    ends = F.array_sort(F.array(flat(F.col("piece.a")), flat(F.col("piece.b"))))
    placed = pieces.select("physical_id", F.inline(F.array(F.struct(F.get(ends, 0).alias("a"), F.get(ends, 1).alias("b")))))
    cuts = F.greatest(F.ceil(F.hypot(F.col("b.x") - F.col("a.x"), F.col("b.y") - F.col("a.y")) / longest), F.lit(1))
    cut = placed.withColumn("cuts", cuts).withColumn("cut", F.explode(F.sequence(F.lit(0).cast("long"), F.col("cuts") - 1)))
    at = lambda axis, step: F.when(step == F.col("cuts"), F.col(f"b.{axis}")).otherwise(
        F.col(f"a.{axis}") + (F.col(f"b.{axis}") - F.col(f"a.{axis}")) * step / F.col("cuts")
    )
    return cut.select("physical_id", *[
        at(axis, step).alias(f"{axis}{end}") for end, step in ((1, F.col("cut")), (2, F.col("cut") + 1)) for axis in "xy"
    ])


def _distance_to_piece(px: str, py: str, piece: str) -> Column:
    """From a point to the nearest point of a straight piece."""
    x, y = F.col(f"{piece}.x1"), F.col(f"{piece}.y1")
    dx, dy = F.col(f"{piece}.x2") - x, F.col(f"{piece}.y2") - y
    along = (F.col(px) - x) * dx + (F.col(py) - y) * dy
    share = F.coalesce(F.least(F.greatest(along / F.nullif(dx * dx + dy * dy, F.lit(0.0)), F.lit(0.0)), F.lit(1.0)), F.lit(0.0))
    return F.hypot(F.col(px) - x - share * dx, F.col(py) - y - share * dy)


def _pieces_cross() -> Column:
    """Whether the ends of each of two pieces lie strictly on different sides of the other."""

    def side(piece: str, px: str, py: str) -> Column:
        x, y = F.col(f"{piece}.x1"), F.col(f"{piece}.y1")
        return F.signum((F.col(f"{piece}.x2") - x) * (F.col(py) - y) - (F.col(f"{piece}.y2") - y) * (F.col(px) - x))

    return (side("a", "b.x1", "b.y1") * side("a", "b.x2", "b.y2") < 0) & (side("b", "a.x1", "a.y1") * side("b", "a.x2", "a.y2") < 0)


def nearby_segments(segments: DataFrame, within_m: float = 250.0) -> DataFrame:
    """All pairs of segments whose lines come within a distance: ``id_a < id_b, distance_m``.

    Pieces are at most 0.4 distances long and are placed by their middle in
    cells of 1.4 distances, so pieces that come close enough lie in the same
    or in neighbouring cells. Each piece is looked up in nine cells.
    """
    cell = 1.4 * within_m
    middle = lambda axis: F.floor((F.col(f"{axis}1") + F.col(f"{axis}2")) / 2 / cell)
    shared_dir(segments.sparkSession)
    pieces = _flat_pieces(segments, 0.4 * within_m).select("*", middle("x").alias("cx"), middle("y").alias("cy")).checkpoint(eager=True)
    shifts = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    spread = pieces.withColumn("shift", F.explode(shifts)).withColumns({"cx": F.col("cx") + F.col("shift.i"), "cy": F.col("cy") + F.col("shift.j")})
    ends = [("a.x1", "a.y1", "b"), ("a.x2", "a.y2", "b"), ("b.x1", "b.y1", "a"), ("b.x2", "b.y2", "a")]
    distance = F.when(_pieces_cross(), F.lit(0.0)).otherwise(F.least(*[_distance_to_piece(*end) for end in ends]))
    # The distance comes out of a generator, so that the filter reads it instead of computing it again.
    near = pieces.alias("a").join(
        spread.alias("b"),
        (F.col("a.cx") == F.col("b.cx")) & (F.col("a.cy") == F.col("b.cy")) & (F.col("a.physical_id") < F.col("b.physical_id")),
    ).select(F.col("a.physical_id").alias("id_a"), F.col("b.physical_id").alias("id_b"), F.inline(F.array(F.struct(distance.alias("d")))))
    closest = near.where(F.col("d") <= within_m).groupBy("id_a", "id_b").agg(F.min("d").alias("d"))
    return closest.select("id_a", "id_b", F.when(F.col("d") < TOUCHING_M, 0.0).otherwise(F.col("d")).alias("distance_m"))


def violation_hot_spots(report: DataFrame, segments: DataFrame, pairs: DataFrame) -> DataFrame:
    """The Getis-Ord statistic Gi* of each segment with a line, over itself and its neighbours.

    ``pairs`` are those of :func:`nearby_segments`. The mean and deviation of
    all totals are two numbers that the driver puts into the expression.
    """
    lined = segment_lines(segments).where(F.col("parts").isNotNull()).select("physical_id")
    totals = report.select("physical_id", sum(F.col(name) for name in COUNT_COLUMNS).alias("total")).join(lined, "physical_id", "left_semi")
    shared_dir(report.sparkSession)
    totals = totals.checkpoint(eager=True)
    total = F.col("total").cast("decimal(38,0)")
    n, added, squares = totals.agg(F.count("*"), F.sum(total), F.sum(F.col("total").cast("decimal(19,0)") * F.col("total").cast("decimal(19,0)"))).first()
    way = lambda one, other: F.struct(F.col(one).alias("physical_id"), F.col(other).alias("near_id"))
    links = pairs.select(F.inline(F.array(way("id_a", "id_b"), way("id_b", "id_a"))))
    near = links.join(totals.select(F.col("physical_id").alias("near_id"), F.col("total").alias("near")), "near_id")
    around = near.groupBy("physical_id").agg(F.count("*").alias("others"), F.sum("near").alias("others_total"))
    scored = totals.join(around, "physical_id", "left").select(
        "physical_id", "total",
        (F.coalesce("others", F.lit(0)) + 1).cast("long").alias("n_near"),
        (F.coalesce("others_total", F.lit(0)) + F.col("total")).cast("long").alias("near_total"),
    )
    if not n or n == 1:
        return scored.withColumn("hot_spot_z", F.lit(None).cast("double"))
    mean = int(added) / n
    deviation = math.sqrt(n * int(squares) - int(added) ** 2) / n
    divisor = F.lit(deviation) * F.sqrt(F.col("n_near") * (F.lit(n) - F.col("n_near")) / F.lit(n - 1))
    z = (F.col("near_total") - F.lit(mean) * F.col("n_near")) / F.nullif(divisor, F.lit(0.0))
    return scored.withColumn("hot_spot_z", F.round(z, 6))
