"""How many different vehicles are ticketed per street and year, kept up to date as files arrive.

Each run adds one small table: per street label, borough and year of its new
files the exact number of violations and a HyperLogLog sketch of their plates.
Sketches merge without the plates they came from, so no file is read again,
and a plate seen in several files counts once. Runs without a commit marker
and files taken before are ignored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtally.operators.joins import broadcast_if_small
from curbtally.operators.trends import counted_violations
from curbtally.operators.violations import clean_violations
from curbtally.plans.incremental import rows_of_new_files
from curbtally.sources.sinks import commit_table, committed_tables

#: 2^12 registers: a standard error of 1.6 %, and 4 KB for a full sketch.
SKETCH_BITS = 12
RUN_SCHEMA = "src_file string, st_label_key string, borocode int, year int, n_rows bigint, plates binary"
STREET = ("st_label_key", "borocode")


def _runs(spark: SparkSession, state: str) -> DataFrame:
    paths = committed_tables(spark, f"{state}/plate-runs")
    return spark.read.schema(RUN_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], RUN_SCHEMA)


def counted_plates(violations: DataFrame, segments: DataFrame) -> DataFrame:
    """Counted violations as ``st_label_key, borocode, year, plate``; blank plates are NULL."""
    counted = counted_violations(clean_violations(violations, keep=("plate_id",)), segments)
    labels = broadcast_if_small(segments.select("physical_id", "st_label_key", F.col("borocode").alias("of_segment")))
    return counted.join(labels, "physical_id").select(
        "st_label_key", F.col("of_segment").alias("borocode"), "year", F.nullif("plate_id", F.lit("")).alias("plate")
    )


def take_plates(spark: SparkSession, segments: DataFrame, violations: DataFrame, state: str) -> bool:
    """Store a summary of the files not taken before; False if there are none. ``segments`` are clean ones."""
    taken = _runs(spark, state).where("src_file is not null").select("src_file").distinct()
    new = rows_of_new_files(violations, taken)
    if new is None:
        return False
    sketches = counted_plates(new, segments).groupBy(*STREET, "year").agg(
        F.count("*").alias("n_rows"), F.hll_sketch_agg("plate", SKETCH_BITS).alias("plates")
    )
    path = f"{state}/plate-runs/run={uuid.uuid4().hex}"
    new.select("src_file").distinct().unionByName(sketches, allowMissingColumns=True).write.parquet(path)
    commit_table(spark, path)
    return True


def distinct_plates_by_street(spark: SparkSession, state: str) -> DataFrame:
    """Violations and estimated vehicles per street and year, and per street over all years (year NULL)."""
    parts = _runs(spark, state).where("src_file is null")
    every = parts.withColumn("year", F.explode(F.array("year", F.lit(None).cast("int"))))
    return every.groupBy(*STREET, "year").agg(
        F.sum("n_rows").alias("n_rows"), F.hll_sketch_estimate(F.hll_union_agg("plates")).cast("double").alias("n_plates")
    )


def plate_estimate_errors(estimates: DataFrame, violations: DataFrame, segments: DataFrame) -> DataFrame:
    """Exact vehicles beside the estimates, with the relative error. Reads all violations, so run it as an audit."""
    plates = counted_plates(violations, segments).withColumn("year", F.explode(F.array("year", F.lit(None).cast("int"))))
    exact = plates.groupBy(*STREET, "year").agg(F.count_distinct("plate").alias("exact")).select(*[F.col(name).alias(f"x_{name}") for name in (*STREET, "year")], "exact")
    same = [F.col(name).eqNullSafe(F.col(f"x_{name}")) for name in (*STREET, "year")]
    error = F.when(F.col("exact") > 0, F.abs(F.col("n_plates") - F.col("exact")) / F.col("exact")).otherwise(F.col("n_plates"))
    return estimates.join(exact, same[0] & same[1] & same[2]).select(*STREET, "year", "n_plates", "exact", error.alias("error"))
