"""How far the trend can be trusted: forecasts tested on later years, and trends tested against chance."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbtally.operators.trends import FIRST_YEAR
from curbtally.schemas import REPORT_YEARS, year_column

#: The first year that can have two earlier ones, and those after it.
TARGET_YEARS = REPORT_YEARS[2:]


def trend_forecast_backtest(report: DataFrame, target_years=TARGET_YEARS) -> DataFrame:
    """Each target year's count beside the forecast of the trend line through earlier years only.

    Years without violations are left out of the fit, as in the report, and a
    forecast needs two others. The line's value comes from exact integer sums
    and one division. Columns: physical_id, target_year, forecast, actual,
    last_count (of the year before), trend_error, last_error.
    """
    tests = []
    for target in target_years:
        earlier = [year for year in REPORT_YEARS if year < target]
        counts = {year - FIRST_YEAR: F.col(year_column(year)) for year in earlier}
        seen = {x: F.when(count > 0, 1).otherwise(0).cast("long") for x, count in counts.items()}
        tests.append(F.struct(
            F.lit(target).alias("target_year"),
            sum(seen.values()).alias("k"),
            sum(seen[x] * x for x in counts).alias("sx"),
            sum(seen[x] * x * x for x in counts).alias("sxx"),
            sum(counts.values()).alias("sy"),
            sum(counts[x] * x for x in counts).alias("sxy"),
            F.col(year_column(target)).alias("actual"),
            F.col(year_column(target - 1)).alias("last_count"),
        ))
    rows = report.select("physical_id", F.inline(F.array(*tests))).where(F.col("k") >= 2)
    spread = F.col("k") * F.col("sxx") - F.col("sx") * F.col("sx")
    rise = F.col("k") * F.col("sxy") - F.col("sx") * F.col("sy")
    ahead = F.col("k") * (F.col("target_year") - FIRST_YEAR) - F.col("sx")
    forecast = F.round((F.col("sy") * spread + rise * ahead).cast("double") / (F.col("k") * spread).cast("double"), 6)
    return rows.withColumn("forecast", forecast).select(
        "physical_id", "target_year", "forecast", "actual", "last_count",
        F.abs(F.col("forecast") - F.col("actual")).alias("trend_error"),
        F.abs(F.col("last_count") - F.col("actual")).alias("last_error"),
    )


def forecast_errors(backtest: DataFrame) -> DataFrame:
    """Mean error of the trend, and of simply repeating the last count, per target year."""
    return backtest.groupBy("target_year").agg(
        F.count("*").alias("n_segments"),
        F.avg("trend_error").alias("mean_trend_error"),
        F.avg("last_error").alias("mean_last_error"),
    )


@F.pandas_udf(T.DoubleType())
def _two_sided_p(z: pd.Series) -> pd.Series:
    return z.abs().map(lambda value: math.erfc(value / math.sqrt(2)))


def trend_significance(report: DataFrame, segments: DataFrame) -> DataFrame:
    """Each segment's rise or fall against its borough's, with p-values corrected for the number of tests.

    ``segments`` are clean segments. Under the borough's own spread over the
    years, a segment's mean year has a known mean and variance, so its
    deviation is about normal. All sums are exact until one division. The
    ranking of p-values takes one row per segment, which the city bounds.
    """
    years = [(year - FIRST_YEAR, F.col(year_column(year))) for year in REPORT_YEARS]
    rows = report.join(segments.select("physical_id", "borocode"), "physical_id").select(
        "physical_id", "borocode",
        sum(count for _, count in years).alias("total"),
        sum(count * x for x, count in years).alias("late"),
        sum(count * x * x for x, count in years).alias("later"),
    ).where(F.col("total") > 0)
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    borough = rows.groupBy(F.col("borocode").alias("of")).agg(*[F.sum(name).alias(f"all_{name}") for name in ("total", "late", "later")])
    spread = exact("all_total") * exact("all_later") - exact("all_late") * exact("all_late")
    ahead = exact("all_total") * exact("late") - exact("total") * exact("all_late")
    z = F.when(spread == 0, 0.0).otherwise(ahead.cast("double") / F.sqrt(F.col("total") * F.nullif(spread, F.lit(0)).cast("double")))
    scored = rows.join(borough, F.col("borocode").eqNullSafe(F.col("of"))).select("physical_id", "borocode", "total", z.alias("exact_z"))
    tested = scored.withColumn("p_value", _two_sided_p("exact_z"))
    ranked = tested.withColumns({"rank": F.row_number().over(Window.orderBy("p_value", "physical_id")), "k": F.count("*").over(Window.partitionBy(F.lit(0)))})
    later_ranks = Window.orderBy("rank").rowsBetween(0, Window.unboundedFollowing)
    return ranked.select(
        "physical_id", "borocode", "total", F.round("exact_z", 6).alias("z"), "p_value",
        F.min(F.col("k") * F.col("p_value") / F.col("rank")).over(later_ranks).alias("q_value"),
    )
