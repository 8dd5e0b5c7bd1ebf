"""Daily active user forecasts by country."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    percentile,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from playtally.functions.times import day_index
from playtally.operators.frames import expand_along_axis
from playtally.operators.ranking import total
from playtally.plans.regional import count_active_users_by_country
from playtally.sources.workspace import materialize

HALF_LIFE_DAYS = 21
# Viewer count at which country-level and global weekday seasonality are weighted equally.
PATTERN_PRIOR_VIEWERS = 2000
# Outlier bounds around the same-weekday rolling median: the weeks on either side, the relative
# tolerance, and the number of standard deviations added to that tolerance.
MEDIAN_WEEKS = 6
ORDINARY_DRIFT = 0.1
OUTLIER_DEVIATIONS = 3


def forecast_active_users(
    viewings: DataFrame, users: DataFrame, start: date, days: int = 14
) -> DataFrame:
    """Return the ``forecast`` and actual ``active_users`` for ``days`` dates from ``start``.

    The forecast is a country's level times its weekday seasonality, fitted on all history before
    ``start`` with outliers clipped. The level is exponentially weighted by recency, and dates with
    no activity in any country are treated as missing data. Seasonality for small countries is
    shrunk towards the global pattern. All windows run over one row per country and date.
    """
    daily = materialize(count_active_users_by_country(viewings, users).dropna())
    history = daily.filter(col("date") < start)
    forecast_dates = explode(
        lit([start + timedelta(days=offset) for offset in range(days)])
    )
    calendar = history.select("date").union(
        daily.sparkSession.range(1).select(forecast_dates)
    )
    series = (
        expand_along_axis(history.select("country").distinct(), calendar, "date")
        .join(daily, ["country", "date"], "left")
        .fillna(0)
        .withColumn("weekday", day_index(col("date")))
    )
    fitted = series.transform(_with_history, start).transform(_with_pattern)

    age_days = when(isnotnull("history"), datediff(lit(start), "date"))
    recency_weight = 0.5 ** (age_days / HALF_LIFE_DAYS)
    country_window = Window.partitionBy("country")
    level = try_divide(
        F.sum(recency_weight * col("history")).over(country_window),
        F.sum(recency_weight * col("pattern")).over(country_window),
    )
    return (
        fitted.withColumn("forecast", zeroifnull(level * col("pattern")))
        .filter(col("date") >= start)
        .select("country", "date", "active_users", "forecast")
    )


def _with_history(series: DataFrame, start: date) -> DataFrame:
    """Add ``history``: counts before ``start``, clipped to Poisson bounds around their median."""
    observed = when(col("date") < start, col("active_users"))
    weekday_window = Window.partitionBy("country", "weekday").orderBy("date")
    rolling_window = weekday_window.rowsBetween(-MEDIAN_WEEKS, MEDIAN_WEEKS)
    median = percentile(observed, 0.5).over(rolling_window)
    tolerance = OUTLIER_DEVIATIONS * sqrt(median + 1) + ORDINARY_DRIFT * median
    clipped = least(greatest(observed, median - tolerance), median + tolerance)
    return series.withColumn("history", when(observed.isNotNull(), clipped))


def _with_pattern(series: DataFrame) -> DataFrame:
    """Add ``pattern``: the weekday's seasonal index relative to the country's daily average."""

    def mean_by(partition_col: str) -> Column:
        return avg("history").over(Window.partitionBy(partition_col))

    overall_mean = avg("weekday_mean").over(Window.partitionBy("country"))
    group_keys = ["country", "weekday"]
    return (
        series.withColumn("weekday_mean", mean_by("weekday"))
        .withColumn(
            "common", coalesce(try_divide("weekday_mean", overall_mean), lit(1.0))
        )
        .withColumn("average_day", when(isnotnull("history"), mean_by("country")))
        .withColumn(
            "pattern",
            (
                zeroifnull(total("history", group_keys))
                + PATTERN_PRIOR_VIEWERS * col("common")
            )
            / (zeroifnull(total("average_day", group_keys)) + PATTERN_PRIOR_VIEWERS),
        )
    )
