"""Lines, lengths, neighbours and hot spots against plain Python. All places are made up."""

from __future__ import annotations

import json
import math
import random

import pytest

from builders import seg, segments_df
from curbtally.operators.geometry import geojson_features, nearby_segments, segment_map_layer, violation_hot_spots
from curbtally.schemas import REPORT_SCHEMA

RADIUS = 6_371_008.8


def line(*parts):
    return "MULTILINESTRING (" + ", ".join("(" + ", ".join(f"{lon} {lat}" for lon, lat in part) + ")" for part in parts) + ")"


@pytest.fixture(scope="module")
def lines():
    """Crossing, touching, distant, long and single-point lines, with two parts in some."""
    draw = random.Random(5)
    found = {}
    for pid in range(1, 90):
        lon, lat = -74 + draw.random() * 0.03, 40.7 + draw.random() * 0.03
        parts = []
        for _ in range(draw.choice((1, 1, 2))):
            step = draw.choice((0.0002, 0.001, 0.006))
            parts.append([(round(lon + draw.uniform(-step, step), 6), round(lat + draw.uniform(-step, step), 6)) for _ in range(draw.randint(1, 5))])
        found[pid] = parts
    found[90] = [[found[1][0][0], (-73.99, 40.73)]]  # starts where segment 1 does
    return found


def rows_of(lines, reverse=False):
    rows = [{**seg(str(pid), pid, "A ST", "1"), "the_geom": line(*[part[::-1] if reverse else part for part in parts])} for pid, parts in lines.items()]
    rows.append({**seg("1", 500, "A ST", "1"), "the_geom": line([(0, 0), (1, 1)])})  # a later row of segment 1
    for pid, text in ((200, None), (201, ""), (202, "LINESTRING (1 2, 3 4)"), (203, "MULTILINESTRING ((1 2, 3))")):
        rows.append({**seg(str(pid), pid, "A ST", "1"), "the_geom": text})
    return rows


def pieces(parts):
    x = lambda lon: RADIUS * math.cos(math.radians(40.7)) * math.radians(lon)
    flat = [[(x(lon), RADIUS * math.radians(lat)) for lon, lat in part] for part in parts]
    return [(part[i], part[min(i + 1, len(part) - 1)]) for part in flat for i in range(max(1, len(part) - 1))]


def to_piece(p, a, b):
    length = (b[0] - a[0]) ** 2 + (b[1] - a[1]) ** 2
    share = 0 if length == 0 else min(1, max(0, ((p[0] - a[0]) * (b[0] - a[0]) + (p[1] - a[1]) * (b[1] - a[1])) / length))
    return math.dist(p, (a[0] + share * (b[0] - a[0]), a[1] + share * (b[1] - a[1])))


def apart(one, other):
    (a, b), (c, d) = one, other
    side = lambda p, q, r: (q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0])
    if side(a, b, c) * side(a, b, d) < 0 and side(c, d, a) * side(c, d, b) < 0:
        return 0.0
    return min(to_piece(a, c, d), to_piece(b, c, d), to_piece(c, a, b), to_piece(d, a, b))


def test_pairs_equal_brute_force(spark, lines):
    expected = {}
    for a in lines:
        for b in lines:
            distance = min(apart(p, q) for p in pieces(lines[a]) for q in pieces(lines[b])) if a < b else 999
            if distance <= 250:
                expected[a, b] = 0.0 if distance < 0.01 else distance
    found = {(row[0], row[1]): row[2] for row in nearby_segments(segments_df(spark, rows_of(lines))).collect()}
    assert found.keys() == expected.keys() and len(found) > 100 and 0.0 in found.values()
    assert all(found[pair] == pytest.approx(expected[pair], abs=1e-6) for pair in found)
    turned = nearby_segments(segments_df(spark, rows_of(lines, reverse=True)))
    assert {(row[0], row[1]): row[2] for row in turned.collect()} == found
    assert nearby_segments(segments_df(spark, [])).count() == 0


def report_of(spark, totals):
    return spark.createDataFrame([(pid, total, 0, 0, 0, 0, 0.5) for pid, total in totals.items()], REPORT_SCHEMA)


def test_map_layer(spark, lines):
    totals = {**dict.fromkeys(lines, 7), 200: 1, 201: 2, 202: 3, 203: 4}
    layer = segment_map_layer(report_of(spark, totals), segments_df(spark, rows_of(lines)))
    rows = {row["physical_id"]: row for row in layer.collect()}
    assert rows.keys() == totals.keys()
    for pid, parts in lines.items():
        length = 0
        for part in parts:
            for (lon1, lat1), (lon2, lat2) in zip(part, part[1:]):
                a, b, turn = math.radians(lat1), math.radians(lat2), math.radians(lon2 - lon1)
                cosine = math.hypot(math.cos(b) * math.sin(turn), math.cos(a) * math.sin(b) - math.sin(a) * math.cos(b) * math.cos(turn))
                length += RADIUS * math.atan2(cosine, math.sin(a) * math.sin(b) + math.cos(a) * math.cos(b) * math.cos(turn))
        row, points = rows[pid], [point for part in parts for point in part]
        assert row["length_m"] == pytest.approx(length, rel=1e-6)
        assert (row["min_lon"], row["max_lat"]) == (min(p[0] for p in points), max(p[1] for p in points))
        assert row["per_km"] == (pytest.approx(7000 / length) if length else None)
    assert all(rows[pid]["length_m"] is None and rows[pid]["min_lon"] is None and rows[pid]["per_km"] is None for pid in range(200, 204))
    turned = segment_map_layer(report_of(spark, totals), segments_df(spark, rows_of(lines, reverse=True))).drop("parts")
    assert set(turned.collect()) == set(layer.drop("parts").collect())

    features = {one["properties"]["physical_id"]: one for one in map(json.loads, (row[0] for row in geojson_features(layer).collect()))}
    assert features.keys() == totals.keys() and features[200]["geometry"] is None
    assert features[2]["geometry"] == {"type": "MultiLineString", "coordinates": [[list(p) for p in part] for part in lines[2]]}
    assert features[2]["properties"] == {"physical_id": 2, "total": 7, "per_km": rows[2]["per_km"], "ols_coef": 0.5}


def test_hot_spots(spark, lines):
    segments = segments_df(spark, rows_of(lines))
    totals = {pid: pid * pid % 37 for pid in lines} | {200: 9}
    pairs = nearby_segments(segments)
    near = {pid: {pid} for pid in lines}
    for a, b, _ in pairs.collect():
        near[a].add(b)
        near[b].add(a)
    n, mean = len(lines), sum(totals[pid] for pid in lines) / len(lines)
    deviation = math.sqrt(sum((totals[pid] - mean) ** 2 for pid in lines) / n)
    rows = {row["physical_id"]: row for row in violation_hot_spots(report_of(spark, totals), segments, pairs).collect()}
    assert rows.keys() == lines.keys()
    for pid, others in near.items():
        k, total = len(others), sum(totals[other] for other in others)
        assert (rows[pid]["n_near"], rows[pid]["near_total"]) == (k, total)
        assert rows[pid]["hot_spot_z"] == pytest.approx((total - mean * k) / (deviation * math.sqrt(k * (n - k) / (n - 1))), abs=2e-6)
    alone = violation_hot_spots(report_of(spark, {1: 5}), segments, pairs).collect()
    assert [(row["n_near"], row["hot_spot_z"]) for row in alone] == [(1, None)]
    even = violation_hot_spots(report_of(spark, dict.fromkeys(lines, 3)), segments, pairs)
    assert {row["hot_spot_z"] for row in even.collect()} == {None}
