"""City-level time series by day, month and year."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hazeline.functions import calendar
from hazeline.functions.columns import explode_labelled_rows
from hazeline.measures import PM25, POLLUTANTS, WEATHER
from hazeline.operators.stations import PM25_HIGH
from hazeline.operators.totals import mean_name
from hazeline.study import DEFAULT_STUDY, Study

TREND_DAYS = 7


def daily_trends(readings: DataFrame, window_days: int = TREND_DAYS) -> DataFrame:
    """Compute daily PM2.5 and weather means across each city's stations, with a rolling PM2.5 mean."""
    return (
        readings.groupBy("city", "obs_date")
        .agg(*_mean_columns((PM25, *WEATHER)))
        .withColumn(
            f"pm25_roll{window_days}",
            F.avg("pm25_mean").over(_trailing_days_window(window_days)),
        )
    )


def daily_pm25(readings: DataFrame) -> DataFrame:
    """Compute mean PM2.5 per city and date, with counts of stations reporting it and exceeding `PM25_HIGH`."""
    return readings.groupBy("city", "obs_date").agg(
        F.count(PM25).alias("n_stations_pm25"),
        F.count_if(F.col(PM25) > PM25_HIGH).alias(f"n_gt_{PM25_HIGH}"),
        *_mean_columns([PM25]),
    )


def get_required_trend_days(updates: DataFrame) -> DataFrame:
    """Return the city-days that `compute_trend_updates` needs when the city-days in `updates` change."""
    date_range = F.sequence(
        F.date_sub("obs_date", TREND_DAYS - 1), F.date_add("obs_date", TREND_DAYS - 1)
    )
    return (
        updates.select("city", "obs_date")
        .distinct()
        .withColumn("obs_date", F.explode(date_range))
        .distinct()
    )


def compute_trend_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Recompute the trend rows affected by upserting `updates` into the `existing` rows of `daily_pm25`.

    These are the updated days themselves, and the days whose rolling window includes one.
    """
    rolling_window = _trailing_days_window(TREND_DAYS)
    combined = updates.selectExpr("*", "true AS is_fresh").unionByName(
        existing.selectExpr(*updates.columns, "false AS is_fresh")
    )
    return (
        combined.withColumn(
            "has_fresh", F.bool_or("is_fresh").over(_trailing_days_window(1))
        )
        .filter("is_fresh = has_fresh")
        .select(
            *updates.columns,
            F.avg("pm25_mean").over(rolling_window).alias(f"pm25_roll{TREND_DAYS}"),
            F.bool_or("is_fresh").over(rolling_window).alias("changed"),
        )
        .filter("changed")
        .drop("changed")
    )


def monthly_means(readings: DataFrame) -> DataFrame:
    """Compute monthly pollutant and weather means across all of each city's readings."""
    return (
        readings.groupBy("city", calendar.month_start("obs_date").alias("year_month"))
        .agg(*_mean_columns((*POLLUTANTS, *WEATHER)))
        .withColumn("year_month", calendar.year_month("year_month"))
    )


def year_over_year(
    readings: DataFrame,
    study: Study = DEFAULT_STUDY,
    measures: Sequence[str] = POLLUTANTS,
) -> DataFrame:
    """Compute means per city, calendar month and measure, pivoted to one column per `file_year`."""
    yearly_means = explode_labelled_rows(
        ["measure", *(f"mean_{year}" for year in study.years)],
        {
            m: [
                F.expr(f"avg(if(file_year = {year}, {m}, NULL))")
                for year in study.years
            ]
            for m in measures
        },
    )
    return readings.groupBy("city", F.month("obs_date").alias("month_no")).agg(
        yearly_means
    )


def _trailing_days_window(days: int) -> WindowSpec:
    """Return a per-city range window over the last `days` calendar days; missing days don't extend it."""
    return (
        Window.partitionBy("city")
        .orderBy(F.unix_date("obs_date"))
        .rangeBetween(1 - days, 0)
    )


def _mean_columns(measures: Sequence[str]) -> list[Column]:
    return [F.avg(measure).alias(mean_name(measure)) for measure in measures]
