"""Station-level summaries, trends and rankings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions import calendar
from hazeline.functions.columns import explode_labelled_rows
from hazeline.functions.numbers import (
    percent,
    quantile,
    rounded,
    rounded_sql,
    sorted_values,
)
from hazeline.measures import PM10, PM25, WEATHER
from hazeline.operators.dimensions import season_columns
from hazeline.operators.ordering import with_ranks
from hazeline.operators.state import in_season
from hazeline.operators.totals import mean_name, format_mean
from hazeline.study import DEFAULT_STUDY, Study

# Daily PM2.5 thresholds in µg/m³ for elevated, high and extreme pollution.
PM25_ELEVATED = 60
PM25_HIGH = 120
PM25_EXTREME = 250


def pm25_count_and_mean() -> list[Column]:
    """Return the `n_obs` and `pm25_mean` aggregate expressions used by most reports."""
    return [F.count(PM25).alias("n_obs"), format_mean(F.avg(PM25), PM25)]


def station_summary(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Summarize completeness, PM2.5 mean and range, and mean PM10 and weather per registered station."""
    summary = readings.groupBy("station_id").agg(
        F.count("*").alias("n_station_days"),
        F.count(PM25).alias("n_pm25_obs"),
        rounded(percent(F.count(PM25), F.count("*")), 1).alias("pm25_completeness_pct"),
        format_mean(F.avg(PM25), PM25),
        rounded(F.min(PM25), 1).alias("pm25_min"),
        rounded(F.max(PM25), 1).alias("pm25_max"),
        *(format_mean(F.avg(measure), measure) for measure in (PM10, *WEATHER)),
    )
    stations = registry.select("station_id", "city", "station_name", "geographic_role")
    return stations.join(summary, "station_id")


def monthly_station_mean(
    readings: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute mean PM2.5 per station and month, labelled with the month's study season."""
    return (
        readings.groupBy("station_id", calendar.month_start("obs_date").alias("month"))
        .agg(*pm25_count_and_mean())
        .select(
            "station_id",
            calendar.year_month("month").alias("year_month"),
            *season_columns(calendar.study_season("month", study)),
            "n_obs",
            "pm25_mean",
        )
    )


def season_rankings(readings: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Rank stations per city and season by rounded mean PM2.5, so equal reported values share a rank."""
    means = (
        in_season(readings, study)
        .groupBy("city", "season", "station_id")
        .agg(*pm25_count_and_mean())
    )
    ranked = with_ranks(means, ["city", "season"], "pm25_mean", "station_id")
    return ranked.selectExpr(*means.columns, "int(rank) AS rank_dirtiest")


def like_for_like_seasons(
    readings: DataFrame,
    study: Study = DEFAULT_STUDY,
    months: Sequence[int] = (10, 11, 12),
) -> DataFrame:
    """Compute mean PM2.5 per station and season, using only the `months` common to all seasons."""
    common_month_readings = in_season(readings, study).filter(
        F.month("obs_date").isin(*months)
    )
    return common_month_readings.groupBy("station_id", "season").agg(
        *pm25_count_and_mean()
    )


def exceedance_counts(
    readings: DataFrame,
    study: Study = DEFAULT_STUDY,
    thresholds: Sequence[int] = (PM25_ELEVATED, PM25_HIGH, PM25_EXTREME),
    primary_threshold: int = PM25_HIGH,
) -> DataFrame:
    """Count days strictly above each threshold per station and season, with the percentage for `primary_threshold`."""

    def count_days_above(threshold: int) -> Column:
        return F.count_if(F.col(PM25) > threshold)

    return (
        in_season(readings, study)
        .groupBy("station_id", "season")
        .agg(
            F.count(PM25).alias("n_obs"),
            *(
                count_days_above(threshold).alias(f"days_gt_{threshold}")
                for threshold in thresholds
            ),
            rounded(
                percent(count_days_above(primary_threshold), F.count(PM25)), 1
            ).alias(f"pct_days_gt_{primary_threshold}"),
        )
    )


def rolling_means(
    readings: DataFrame, window_sizes: Sequence[int] = (7, 30)
) -> DataFrame:
    """Compute rolling PM2.5 means and counts. Window frames are row-based, so they extend across missing days."""
    station_window = Window.partitionBy("station_id").orderBy("obs_date")
    frames = {size: station_window.rowsBetween(1 - size, 0) for size in window_sizes}
    return readings.select(
        "station_id",
        "obs_date",
        PM25,
        *(
            F.avg(PM25).over(frame).alias(f"pm25_roll{n}")
            for n, frame in frames.items()
        ),
        *(F.count(PM25).over(frame).alias(f"n_obs_{n}") for n, frame in frames.items()),
    ).withColumns(
        {f"pm25_roll{n}": F.expr(rounded_sql(f"pm25_roll{n}", 1)) for n in frames}
    )


def worst_days(readings: DataFrame, top: int = 10) -> DataFrame:
    """Return each station's `top` highest PM2.5 days; ties can produce additional rows."""
    rank_window = Window.partitionBy("station_id").orderBy(F.desc(PM25))
    return (
        readings.filter(F.isnotnull(PM25))
        .select(
            "station_id", "obs_date", PM25, F.rank().over(rank_window).alias("day_rank")
        )
        .filter(F.col("day_rank") <= top)
    )


def station_distribution(
    readings: DataFrame, keys: Sequence[str] = ("station_id",)
) -> DataFrame:
    """Compute summary statistics for both pollutants, and weather means, per station."""
    stats = readings.groupBy(*keys).agg(
        F.count(PM25).alias("pm25_count"),
        F.min(PM25).alias("pm25_min"),
        F.max(PM25).alias("pm25_max"),
        F.stddev_samp(PM25).alias("pm25_std"),
        F.stddev_samp(PM10).alias("pm10_std"),
        sorted_values(PM25).alias("pm25_sorted"),
        sorted_values(PM10).alias("pm10_sorted"),
        *(
            F.avg(measure).alias(mean_name(measure))
            for measure in (PM25, PM10, *WEATHER)
        ),
    )
    output_columns = [
        *(f"pm25_{name}" for name in ("mean", "median", "std", "min", "max")),
        *(f"pm10_{name}" for name in ("mean", "median", "std")),
        *map(mean_name, WEATHER),
    ]
    medians = {
        f"{prefix}_median": quantile(f"{prefix}_sorted", 0.5)
        for prefix in ("pm25", "pm10")
    }
    return stats.withColumns(medians).select(
        *keys, "pm25_count", *(rounded(name, 2).alias(name) for name in output_columns)
    )


def station_leaderboards(readings: DataFrame) -> DataFrame:
    """Rank each city's stations by five PM2.5 statistics, breaking ties by ascending station id."""
    leaderboard_rows = explode_labelled_rows(
        ["board", "score"],
        {
            "highest_mean": ["pm25_mean"],
            "lowest_mean": ["pm25_mean"],
            "highest_median": ["pm25_median"],
            "highest_std": ["pm25_std"],
            "highest_max": ["pm25_max"],
        },
    )
    scores = (
        station_distribution(readings, ["city", "station_id"])
        .select("city", "station_id", leaderboard_rows)
        .selectExpr("*", "if(board = 'lowest_mean', 0 - score, score) AS merit")
    )
    return with_ranks(scores, ["city", "board"], "merit", "station_id").selectExpr(
        "city", "board", "station_id", "int(place) AS place", "score"
    )
