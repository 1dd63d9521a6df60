"""Parsers against independent Python statements of their rules, on many random values.

Every street name, number, date and line here is made up for the tests.
"""

from __future__ import annotations

import calendar
import csv
import io
import random
import re

from pyspark.sql import functions as F

from curbtally.functions import csv_fields, house_number, house_number_strict, issue_year, range_bound

LONG_MAX = 2 ** 63 - 1


def run(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[1] for r in df.select("i", fn(F.col("v"))).orderBy("i").collect()]


def test_csv_round_trip(spark):
    rng = random.Random(11)
    alphabet = ['a', 'b', ' ', ',', '"', '\\', '1', 'é', '-']
    rows = []
    for _ in range(400):
        n = rng.randint(1, 12)
        rows.append(["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6))) for _ in range(n)])
    lines = []
    for fields in rows:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(fields)
        lines.append(buf.getvalue())
    got = run(spark, csv_fields, lines)
    # The writer quotes a lone empty field, so no line is empty and every split equals its fields.
    for fields, line, out in zip(rows, lines, got):
        assert list(out) == fields, line


def python_house_number(text):
    if text is None or text == "":
        return 0
    joined = re.sub(r"[ \t\n\x0b\f\r-]", "", text)
    if not re.fullmatch(r"\+?[0-9]+", joined, flags=re.ASCII):
        return None
    value = int(joined)
    return value if value <= LONG_MAX else None


def python_house_number_strict(text):
    if text is None or not re.fullmatch(r"[0-9-]+", text, flags=re.ASCII) or not re.search(r"[0-9]", text):
        return None
    value = int(text.replace("-", ""))
    return value if value <= LONG_MAX else None


def python_range_bound(text):
    if text is None or text == "":
        return 0
    joined = re.sub(r"-0?", "", text)
    if not re.fullmatch(r"\+?[0-9]+", joined, flags=re.ASCII):
        return None
    value = int(joined)
    return value if value <= LONG_MAX else None


def python_issue_year(text):
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text or "", flags=re.ASCII)
    if not m:
        return None
    month, day, year = (int(g) for g in m.groups())
    if not 1 <= month <= 12 or year == 0:
        return None
    return year if 1 <= day <= calendar.monthrange(year, month)[1] else None


def random_numbers(rng, n):
    pieces = ["0", "7", "12", "187", "-", " ", "+", "A", "09", "\t", "1/2", ".", "９", "99999999999"]
    return [None if rng.random() < 0.03 else "".join(rng.choice(pieces) for _ in range(rng.randint(0, 4)))
            for _ in range(n)]


def test_house_numbers_and_bounds(spark):
    values = random_numbers(random.Random(5), 600)
    assert run(spark, house_number, values) == [python_house_number(v) for v in values]
    assert run(spark, house_number_strict, values) == [python_house_number_strict(v) for v in values]
    assert run(spark, range_bound, values) == [python_range_bound(v) for v in values]


def test_issue_years(spark):
    rng = random.Random(3)
    values = []
    for _ in range(600):
        m, d, y = rng.randint(0, 14), rng.randint(0, 32), rng.choice([1900, 2000, 2015, 2016, 2019, 2024, 15])
        sep = rng.choice(["/", "/", "/", "-"])
        values.append(f"{m:0{rng.randint(1, 3)}d}{sep}{d:0{rng.randint(1, 2)}d}/{y}" + rng.choice(["", "", " 12:00"]))
    assert run(spark, issue_year, values) == [python_issue_year(v) for v in values]
