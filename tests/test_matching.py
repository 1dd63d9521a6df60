"""Assigning violations to segments: the cases that are easy to get wrong.

Every street name, number, date and line here is made up for the tests.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from builders import seg, segments_df, vio, violations_df
from curbtally.operators.matching import (
    assign_segment_ids,
    build_address_index,
    filter_matched,
    join_address_any_row,
    join_address_range,
    match_parity_range,
)
from curbtally.operators.segments import clean_segments
from curbtally.operators.violations import clean_violations


def assigned(spark, seg_rows, vio_rows):
    segs = clean_segments(segments_df(spark, seg_rows))
    clean = clean_violations(violations_df(spark, vio_rows))
    out = assign_segment_ids(clean, segs).orderBy("summons_number").collect()
    return [r["physical_id"] for r in out]


def test_overlap_takes_lowest_id_once(spark):
    segs = [seg("20", 1, "OAK ST", "1", "1", "51", "2", "50"), seg("10", 2, "OAK ST", "1", "41", "99", "40", "98")]
    vios = [vio("03/04/2016", "NY", "45", "Oak St"), vio("03/04/2016", "NY", "45", "Oak St")]
    assert assigned(spark, segs, vios) == [10, 10]


def test_wrong_side_and_wrong_borough_do_not_match(spark):
    segs = [seg("5", 1, "ELM AV", "2", "1", "9", "100", "200")]
    vios = [vio("05/06/2017", "BX", "150", "ELM AV"),   # even, right side
            vio("05/06/2017", "BX", "151", "ELM AV"),   # odd, only the right side covers it
            vio("05/06/2017", "K", "150", "ELM AV"),    # right street, wrong borough
            vio("05/06/2017", "BX", "7", "elm av")]     # odd, left side, other case
    assert assigned(spark, segs, vios) == [5, None, None, 5]


def test_blank_house_number_is_zero_and_even(spark):
    segs = [seg("8", 1, "PINE PL", "3", "1", "9", "", ""), seg("9", 2, "ASH PL", "3", "1", "9", "2", "8")]
    vios = [vio("07/08/2018", "K", "", "PINE PL"), vio("07/08/2018", "K", None, "PINE PL"),
            vio("07/08/2018", "K", "", "ASH PL"), vio("07/08/2018", "K", "12A", "PINE PL")]
    assert assigned(spark, segs, vios) == [8, 8, None, None]


def test_segment_zero_is_assigned_then_dropped(spark):
    segs = [seg("0", 1, "BAY ST", "5"), seg("3", 2, "BAY ST", "5")]
    vios = [vio("01/02/2019", "R", "10", "BAY ST")]
    segs_df = clean_segments(segments_df(spark, segs))
    clean = clean_violations(violations_df(spark, vios))
    rows = assign_segment_ids(clean, segs_df)
    assert [r["physical_id"] for r in rows.collect()] == [0]
    assert filter_matched(rows).count() == 0


def test_first_row_of_an_id_is_kept(spark):
    segs = [seg("4", 1, "FIR CT", "4", "1", "9", "2", "8"), seg("4", 2, "FIR CT", "4", "11", "19", "12", "18")]
    vios = [vio("02/03/2015", "Q", "5", "FIR CT"), vio("02/03/2015", "Q", "15", "FIR CT")]
    assert assigned(spark, segs, vios) == [4, None]
    # The oldest rule lets the later row match.
    raw = segments_df(spark, segs)
    strict = clean_violations(violations_df(spark, vios), keep=(), strict=True)
    rows = join_address_any_row(strict, raw).orderBy("house_no_strict").collect()
    assert [(r["house_no_strict"], r["src_line"], r["physical_id"]) for r in rows] == [(5, 1, 4), (15, 2, 4)]


def test_index_lists_both_names(spark):
    segs = [seg("1", 1, "W 4 ST", "1", full="WEST 4 STREET"), seg("2", 2, "W 4 ST", "1"), seg("3", 3, "X", None)]
    index = build_address_index(clean_segments(segments_df(spark, segs)))
    got = {(r["street"], r["borocode"]): (r["n_entries"], list(r["physical_ids"])) for r in index.collect()}
    assert got == {("w 4 st", 1): (3, [1, 2, 2]), ("west 4 street", 1): (1, [1])}


def brute_force(seg_rows, vio_rows):
    """Lowest fitting id per violation by scanning every kept segment."""
    from curbtally.schemas import COUNTY_ALIASES

    boro = {a: c for c, names in COUNTY_ALIASES.items() for a in names}
    first = {}
    for r in sorted(seg_rows, key=lambda r: r["src_line"]):
        first.setdefault(int(r["physicalid"]), r)
    out = []
    for v in vio_rows:
        b = boro.get(v["violation_county"])
        h = int(v["house_number"]) if v["house_number"] else 0
        street = v["street_name"].lower()
        best = None
        for pid, s in first.items():
            if s["borocode"] is None or int(s["borocode"]) != b:
                continue
            if street not in (s["st_label"].lower(), s["full_stree"].lower()):
                continue
            lo, hi = (s["r_low_hn"], s["r_high_hn"]) if h % 2 == 0 else (s["l_low_hn"], s["l_high_hn"])
            lo, hi = int(lo or 0), int(hi or 0)
            if lo <= h <= hi and (best is None or pid < best):
                best = pid
        out.append(best)
    return out


def test_matches_brute_force_on_random_rows(spark):
    rng = random.Random(7)
    streets = ["OAK ST", "ELM AV", "LONG RD"]
    seg_rows, line = [], 1
    for pid in range(60):
        for _ in range(rng.choice([1, 1, 2])):
            street = rng.choice(streets)
            lo = rng.randrange(0, 3000)
            width = rng.choice([20, 80, 300, 20000])  # some ranges cross many buckets
            seg_rows.append(seg(str(pid), line, street, rng.choice(["1", "2", None]),
                                str(lo | 1), str((lo + width) | 1), str(lo & ~1), str((lo + width) & ~1)))
            line += 1
    vio_rows = [vio("06/07/2016", rng.choice(["NY", "BX", "ZZ"]),
                    rng.choice(["", str(rng.randrange(0, 25000))]), rng.choice(streets).lower())
                for _ in range(400)]
    expected = [e for v, e in zip(vio_rows, brute_force(seg_rows, vio_rows)) if v["violation_county"] != "ZZ"]
    assert assigned(spark, seg_rows, vio_rows) == expected


def test_join_address_range_counts_fits_and_rows(spark):
    segs = [seg("20", 1, "OAK ST", "1", "1", "51", "2", "50"), seg("10", 2, "OAK ST", "1", "41", "99", "40", "98")]
    vios = [vio("03/04/2016", "NY", "45", "OAK ST"), vio("03/04/2016", "NY", "45", "OAK ST"),
            vio("03/04/2016", "NY", "3", "OAK ST"), vio("03/04/2016", "NY", "W", "OAK ST")]
    segs_df = clean_segments(segments_df(spark, segs))
    clean = clean_violations(violations_df(spark, vios))
    got = {r["house_no"]: (r["physical_id"], r["n_fits"], r["n_rows"])
           for r in join_address_range(clean, segs_df).collect()}
    assert got == {45: (10, 2, 2), 3: (20, 1, 1), None: (None, 0, 1)}
    fits = match_parity_range(clean, segs_df).where(F.col("house_no") == 45).count()
    assert fits == 2


def test_quarantine_reasons_in_order(spark):
    from curbtally.operators.quality import QUARANTINE_REASONS, violation_quarantine

    segs = [seg("0", 1, "BAY ST", "5"), seg("3", 2, "BAY ST", "5"), seg("4", 3, "OAK ST", "1", "1", "9", "2", "8")]
    vios = [vio("2016-01-05", "R", "10", "BAY ST"),      # bad_date
            vio("01/05/2014", "R", "10", "BAY ST"),      # year_out_of_range
            vio("01/05/2016", "BK", "10", "BAY ST"),     # unknown_county
            vio("01/05/2016", "NY", "10", "BAY ST"),     # unknown_street: right name, wrong borough
            vio("01/05/2016", "NY", "5A", "OAK ST"),     # bad_house_number
            vio("01/05/2016", "NY", "51", "OAK ST"),     # no_range_match
            vio("01/05/2016", "R", "10", "BAY ST"),      # matched_segment_zero
            vio("01/05/2016", "NY", "4", "OAK ST")]      # counted
    rows = violation_quarantine(violations_df(spark, vios), clean_segments(segments_df(spark, segs)))
    got = [r["reason"] for r in rows.orderBy("summons_number").collect()]
    assert got == list(QUARANTINE_REASONS)


def test_extreme_and_wide_ranges(spark):
    top = str(2 ** 63 - 1)
    segs = [seg("9", 1, "LONG RD", "1", "1", "99", "0", top),          # right side reaches the largest value
            seg("5", 2, "LONG RD", "1", "1", "999999", "100", "200"),  # narrow right range inside the wide one
            seg("7", 3, "LONG RD", "1", "3", "3", "2", "2")]
    vios = [vio("01/02/2016", "NY", str(2 ** 63 - 2), "LONG RD"),     # only the wide range
            vio("01/02/2016", "NY", "150", "LONG RD"),               # wide (9) and narrow (5): 5 wins
            vio("01/02/2016", "NY", "500001", "LONG RD"),            # odd, left side of 5 only
            vio("01/02/2016", "NY", "3", "LONG RD"),                 # odd: 5 and 7 and 9 fit, 5 wins
            vio("01/02/2016", "NY", "", "LONG RD"),                  # blank is 0: only 9 starts at 0
            vio("01/02/2016", "NY", "99999999999999999999", "LONG RD")]  # over 64 bits: no number
    assert assigned(spark, segs, vios) == [9, 5, 5, 5, 9, None]
    expected = brute_force(segs, [v for v in vios[:-1]]) + [None]
    assert assigned(spark, segs, vios) == expected


def test_street_spelling_suggestions(spark):
    from curbtally.operators.matching import street_spelling_suggestions

    segs = [seg("1", 1, "OAK ST", "1", full="OAK STREET"), seg("2", 2, "ELM AV", "1", full="ELM AVENUE"),
            seg("3", 3, "ELM AVE", "1")]
    vios = [vio("01/02/2016", "NY", "4", "oak  st"), vio("01/02/2016", "NY", "4", " OAK ST"),
            vio("01/02/2016", "NY", "4", "elm ave"), vio("01/02/2016", "NY", "4", "Elm  Avenue "),
            vio("01/02/2016", "BX", "4", "oak st"), vio("01/02/2016", "NY", "4", "pine rd"),
            vio("01/02/2016", "NY", "4", "oak street")]   # indexed: not a suggestion case
    rows = street_spelling_suggestions(clean_violations(violations_df(spark, vios)),
                                       clean_segments(segments_df(spark, segs)))
    got = {(r["street"], r["borocode"]): (r["n_rows"], r["suggestion"], r["n_candidates"]) for r in rows.collect()}
    assert got == {("oak  st", 1): (1, "oak st", 2), (" oak st", 1): (1, "oak st", 2),
                   ("elm  avenue ", 1): (1, "elm av", 3), ("oak st", 2): (1, None, 0),
                   ("pine rd", 1): (1, None, 0)}
