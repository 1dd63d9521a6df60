"""Raw text files as tables of lines, and header handling.

A text file becomes rows ``(src_file, line_no, line)``. Line numbers are
found without funnelling a file into one task: each input split counts its
lines, a running sum over the splits of a file gives each split's first line
number, and every line adds its position inside the split. The lines are
written out with their split and position first, because Spark cuts files into
other splits when executors join or leave between two reads.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbtally.operators.joins import broadcast_if_small
from curbtally.session import fresh_path


def split_paths(paths) -> list[str]:
    """A list of paths, or one string of comma-separated paths, as a list."""
    if isinstance(paths, str):
        paths = paths.split(",")
    return [p.strip() for p in paths if p and p.strip()]


def _literal(path: str) -> str:
    """A path whose special characters stand for themselves where a glob is read."""
    return re.sub(r"([{}\[\]*?\\])", r"\\\1", path)


def scan_text_files(spark: SparkSession, paths, name_by: str = "file") -> DataFrame:
    """Read files, folders or globs as one table of lines.

    A file listed twice, by the same path or by two that cover it, contributes
    all its lines twice. Lines are kept as they are: empty lines and header
    lines stay. ``src_file`` is the file's name and lines are numbered per
    file. With ``name_by='folder'`` it is the name of the folder holding the
    file, and lines are numbered across its part files in name order (for
    data sets written as a folder of part files).
    """
    if name_by not in ("file", "folder"):
        raise ValueError("name_by is 'file' or 'folder'")
    listed = split_paths(paths)
    if not listed:
        raise ValueError("no input paths")
    file_path = F.col("_metadata.file_path").alias("file_path")
    # This listing reads no file contents. Only file names come to the driver, which lists them anyway.
    found = spark.read.format("binaryFile").load(listed).select("path", file_path)
    files = sorted({row["path"] for row in found.select("path").collect()})
    if not files:
        return spark.createDataFrame([], "src_file string, line_no bigint, line string")
    repeats = found.groupBy("file_path").agg(F.count(F.lit(1)).alias("repeats"))

    source = F.col("file_path") if name_by == "file" else F.regexp_replace("file_path", "/[^/]*$", "")
    named = F.col("_metadata.file_name") if name_by == "file" else F.element_at(F.split("_metadata.file_path", "/"), -2)
    lines = spark.read.text([_literal(path) for path in files]).select(
        file_path,
        named.alias("src_file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_pos"),
        F.col("value").alias("line"),
    )
    # The files are read once: counts and lines then agree on the splits, whatever the cluster does.
    placed = fresh_path(spark, "text_lines")
    lines.write.parquet(placed)
    lines = spark.read.schema(lines.schema).parquet(placed)
    split_key = ["file_path", "block_start"]
    splits = lines.groupBy(*split_key).agg(F.min("row_pos").alias("first_pos"), F.count(F.lit(1)).alias("n_lines"))
    before = Window.partitionBy(source).orderBy(*split_key).rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("lines_before", F.coalesce(F.sum("n_lines").over(before), F.lit(0))).drop("n_lines")
    # One row per input split.
    splits = broadcast_if_small(splits.join(repeats, "file_path"))
    return lines.join(splits, split_key).select(
        "src_file",
        (F.col("lines_before") + F.col("row_pos") - F.col("first_pos") + 1).alias("line_no"),
        "line",
        F.explode(F.sequence(F.lit(1), F.col("repeats"))).alias("copy"),
    ).drop("copy")


def scan_text_lines(spark: SparkSession, paths) -> DataFrame:
    """Read files, folders or globs as ``(src_file, line)`` rows, without numbering.

    For inputs whose rows do not need their position, this is a plain
    splittable text scan.
    """
    listed = split_paths(paths)
    if not listed:
        raise ValueError("no input paths")
    return spark.read.text(listed).select(
        F.col("_metadata.file_name").alias("src_file"), F.col("value").alias("line")
    )


def first_file_header(spark: SparkSession, paths) -> str | None:
    """Line 1 of the alphabetically first file, reading only the start of that file."""
    files = spark.read.text(split_paths(paths)).inputFiles()
    if not files:
        return None
    first = min(files, key=lambda f: (f.rsplit("/", 1)[-1], f))
    row = spark.read.text(first).limit(1).first()
    return None if row is None else row["value"]


def header_line(lines: DataFrame) -> str | None:
    """The first line of the alphabetically first file, or None without lines."""
    row = (
        lines.where(F.col("line_no") == 1)
        .agg(F.min_by("line", "src_file").alias("header"))
        .first()
    )
    return None if row is None else row["header"]


def drop_header_lines(lines: DataFrame, header: str | None = None) -> DataFrame:
    """Drop every line exactly equal to the header, wherever it stands."""
    if header is None:
        header = header_line(lines)
    if header is None:
        return lines
    return lines.where(F.col("line") != F.lit(header))
