"""Writing the report as headerless CSV and intermediate results as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbtally.schemas import REPORT_SCHEMA


def write_report_csv(report: DataFrame, path: str, mode: str = "overwrite",
                     single_file: bool = False) -> None:
    """Write the report sorted by segment id, without a header.

    ``mode='overwrite'`` replaces earlier output; ``mode='error'`` fails when
    the path exists and leaves it untouched. ``single_file`` writes one part
    file; the report has one row per segment, so it stays small.
    """
    if single_file:
        ordered = report.repartition(1).sortWithinPartitions("physical_id")
    else:
        ordered = report.orderBy("physical_id")
    ordered.write.mode(mode).option("header", False).csv(path)


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """A written report read back with its column types, ordered by id."""
    return spark.read.schema(REPORT_SCHEMA).option("header", False).csv(path).orderBy("physical_id")


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


COMMIT_MARKER = "_COMMITTED"


def commit_table(spark: SparkSession, path: str) -> None:
    """Mark a written table as complete. Readers of the table skip the marker."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, COMMIT_MARKER)
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, False).close()


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the folders right below one, by name; none if it doesn't exist."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    return sorted(status.getPath().toString() for status in fs.listStatus(root) if status.isDirectory())


def committed_tables(spark: SparkSession, folder: str) -> list[str]:
    """The tables right below a folder that carry the commit marker."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    markers = {path: hadoop_path(path, COMMIT_MARKER) for path in subfolders(spark, folder)}
    return [path for path, marker in markers.items() if marker.getFileSystem(conf).exists(marker)]
