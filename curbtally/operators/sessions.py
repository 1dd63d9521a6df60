"""When violations happen: weekly profiles of segments and sessions of vehicles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbtally.functions import clock_hour, clock_minutes, issue_date
from curbtally.operators.trends import counted_violations
from curbtally.operators.violations import clean_violations
from curbtally.session import shared_dir

DAY_MINUTES = 24 * 60


def segment_week_profile(violations: DataFrame, segments: DataFrame) -> DataFrame:
    """Counted violations per segment, weekday (1 is Monday) and hour of day.

    A time that can't be read gives a NULL hour; the violation still counts.
    The violation rows are looked up and counted map-side.
    """
    clean = clean_violations(violations, keep=("issue_date", "violation_time"))
    timed = counted_violations(clean, segments).select(
        "physical_id",
        (F.weekday(issue_date("issue_date")) + 1).cast("int").alias("weekday"),
        clock_hour("violation_time").alias("hour"),
    )
    return timed.groupBy("physical_id", "weekday", "hour").agg(F.count("*").alias("n"))


def plate_sessions(violations: DataFrame, gap_minutes: int = DAY_MINUTES) -> DataFrame:
    """Runs of each plate's violations without a gap of more than ``gap_minutes``.

    The gap must be a day at least, so all violations of one day belong
    together. Rows are therefore first counted per plate, day and street,
    map-side. Only one row per plate and day is put in order, so a plate
    on a third of all rows leaves a few thousand rows to a task; its streets
    and counts are joined and added up spread over its days.
    """
    if gap_minutes < DAY_MINUTES:
        raise ValueError("the gap must be at least a day")
    times = violations.where(F.col("plate_id") != "").select("plate_id", F.inline(F.array(F.struct(
        F.unix_date(issue_date("issue_date")).alias("day"),
        clock_minutes("violation_time").alias("minute"),
        F.nullif(F.lower("street_name"), F.lit("")).alias("street"),
    )))).where(F.col("day").isNotNull() & F.col("minute").isNotNull())
    shared_dir(times.sparkSession)
    streets = times.groupBy("plate_id", "day", "street").agg(
        F.count("*").alias("n"), F.min("minute").alias("first"), F.max("minute").alias("last")
    ).checkpoint(eager=True)

    minute = lambda name: F.col("day").cast("long") * DAY_MINUTES + F.col(name)
    days = streets.groupBy("plate_id", "day").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    by_day = Window.partitionBy("plate_id").orderBy("day")
    gap = minute("first") - F.lag(minute("last")).over(by_day)
    starts = days.withColumn("start", F.when(F.coalesce(gap > gap_minutes, F.lit(True)), minute("first")))
    # Starts only grow from day to day, so the largest so far is the one of this session.
    in_session = starts.select("plate_id", "day", F.max("start").over(by_day).alias("start"))
    sessions = streets.join(in_session, ["plate_id", "day"]).groupBy("plate_id", "start").agg(
        F.max(minute("last")).alias("end"), F.sum("n").alias("n_rows"), F.count_distinct("street").alias("n_streets")
    )

    def moment(name: str) -> F.Column:
        day = F.date_from_unix_date(F.floor(F.col(name) / DAY_MINUTES).cast("int"))
        return day.cast("timestamp_ntz") + F.make_dt_interval(mins=F.pmod(F.col(name), F.lit(DAY_MINUTES)).cast("int"))

    return sessions.select("plate_id", moment("start").alias("started"), moment("end").alias("ended"), "n_rows", "n_streets")
