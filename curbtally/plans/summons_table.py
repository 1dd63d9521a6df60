"""One typed table with the latest record of every summons number, partitioned by issue year.

Violation files are loaded as they arrive, in any order, and each counts once.
A load rewrites only the years it touches: those of its own records and those
where an earlier record of one of its numbers lies. It writes them into a
folder of its own; the table consists of the newest committed copy of each
year. So readers never see half a load, and a load stopped midway is simply
taken again. Replaced copies stay on disk, because readers may still use them.

A load's folder holds ``rows`` (partitioned by ``issue_year``), ``quarantine``
(records with a bad number or date) and ``log`` (the files taken and the years
rewritten).
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtally.functions import borough_code, issue_date, numeric_id
from curbtally.sources.csv_lines import violation_rows_from_lines
from curbtally.sources.sinks import commit_table, committed_tables

TEXT_FIELDS = ("plate_id", "violation_code", "house_number", "street_name")
USED_FIELDS = ("summons_number", "issue_date", "violation_county", *TEXT_FIELDS)
TABLE_COLUMNS = ("summons_number", "issue_date", "issue_year", "borocode", *TEXT_FIELDS, "src_file", "line_no", "n_records")
TABLE_SCHEMA = (
    "summons_number bigint, issue_date date, borocode int, plate_id string, violation_code string, "
    "house_number string, street_name string, src_file string, line_no bigint, n_records bigint, issue_year int"
)
LOG_SCHEMA = "src_file string, issue_year int, n_rows bigint"


def _loads(spark: SparkSession, state: str) -> list[str]:
    return committed_tables(spark, f"{state}/loads")


def _log(spark: SparkSession, state: str) -> DataFrame | None:
    """The log rows of all committed loads, each with its load's position."""
    loads = _loads(spark, state)
    if not loads:
        return None
    names = F.array(*[F.lit(path.rsplit("/", 1)[1]) for path in loads])
    folder = F.element_at(F.split("_metadata.file_path", "/"), -3)
    log = spark.read.schema(LOG_SCHEMA).parquet(*[f"{path}/log" for path in loads])
    return log.select("*", F.array_position(names, folder).alias("load"))


def current_summons(spark: SparkSession, state: str) -> DataFrame:
    """The table as of the last committed load."""
    log, loads = _log(spark, state), _loads(spark, state)
    years = [] if log is None else log.where("issue_year is not null").groupBy("issue_year").agg(
        F.max_by("load", "load").alias("load"), F.max_by("n_rows", "load").alias("n_rows")
    ).where("n_rows > 0").collect()  # one row per calendar year
    found = spark.createDataFrame([], TABLE_SCHEMA)
    for at in sorted({row["load"] for row in years}):
        rows = f"{loads[at - 1]}/rows"
        parts = [f"{rows}/issue_year={row['issue_year']}" for row in years if row["load"] == at]
        found = found.unionByName(spark.read.schema(TABLE_SCHEMA).option("basePath", rows).parquet(*parts))
    return found.select(*TABLE_COLUMNS)


def quarantined_records(spark: SparkSession, state: str) -> DataFrame:
    """Records of all loaded files without a valid number or date, as text, with the reason."""
    schema = ", ".join(f"{name} string" for name in USED_FIELDS) + ", src_file string, line_no bigint, reason string"
    loads = _loads(spark, state)
    return spark.read.schema(schema).parquet(*[f"{path}/quarantine" for path in loads]) if loads else spark.createDataFrame([], schema)


def _latest(rows: DataFrame) -> DataFrame:
    """One row per summons number: the last in file order, with all its records counted. Combines map-side."""
    others = [name for name in TABLE_COLUMNS if name not in ("summons_number", "src_file", "line_no", "n_records")]
    merged = rows.groupBy("summons_number").agg(F.max(F.struct("src_file", "line_no", *others)).alias("row"), F.sum("n_records").alias("n_records"))
    return merged.select("summons_number", "row.*", "n_records").select(*TABLE_COLUMNS)


def load_summons_files(spark: SparkSession, lines: DataFrame, state: str, header: str | None = None) -> bool:
    """Load the files among ``lines`` that were not taken before; False if there are none."""
    log = _log(spark, state)
    files = lines.select("src_file").distinct()
    if log is not None:
        files = files.join(log.select("src_file"), "src_file", "left_anti")
        lines = lines.join(F.broadcast(files), "src_file", "left_semi")  # one row per file
    if files.isEmpty():
        return False
    # Ids start with the time, or one past the last load's, so their order is the order of the loads.
    last = max((int(path.rsplit("load=", 1)[1][:15]) for path in _loads(spark, state)), default=0)
    load = f"{state}/loads/load={max(int(time.time() * 1000), last + 1):015d}-{uuid.uuid4().hex[:8]}"

    records = violation_rows_from_lines(lines, header, fields=USED_FIELDS)
    number, date = numeric_id("summons_number"), issue_date("issue_date")
    reason = F.when(number.isNull(), "bad_number").when(date.isNull(), "bad_date")
    records.withColumn("reason", reason).where("reason is not null").write.parquet(f"{load}/quarantine")
    typed = records.where(number.isNotNull() & date.isNotNull()).select(
        number.alias("summons_number"), date.alias("issue_date"), F.year(date).alias("issue_year"),
        borough_code("violation_county").alias("borocode"), *TEXT_FIELDS, "src_file", "line_no", F.lit(1).cast("long").alias("n_records"),
    )
    _latest(typed).write.parquet(f"{load}/arrived")
    arrived = spark.read.parquet(f"{load}/arrived")

    current = current_summons(spark, state)
    replaced = current.join(arrived.select("summons_number"), "summons_number", "left_semi")
    touched = [row[0] for row in arrived.select("issue_year").union(replaced.select("issue_year")).distinct().collect()]  # calendar years
    merged = _latest(arrived.unionByName(current.where(F.col("issue_year").isin(touched))))
    # The hint splits years with many rows over several files and writes small ones as one.
    merged.hint("rebalance", "issue_year").write.partitionBy("issue_year").parquet(f"{load}/rows")
    written = spark.read.schema(TABLE_SCHEMA).parquet(f"{load}/rows").groupBy("issue_year").agg(F.count("*").alias("n_rows"))
    years = spark.createDataFrame([(year,) for year in touched], "issue_year int").join(written, "issue_year", "left").na.fill(0, ["n_rows"])
    files.unionByName(years, allowMissingColumns=True).select("src_file", "issue_year", "n_rows").write.parquet(f"{load}/log")
    commit_table(spark, load)
    return True
