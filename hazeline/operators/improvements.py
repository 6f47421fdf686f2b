"""Rank the stations that improved least after stage escalations. Descriptive only; not evidence of policy failure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.execution import checkpoint
from hazeline.functions.numbers import rounded
from hazeline.operators.joins import join_on_city
from hazeline.operators.ordering import with_ranks
from hazeline.operators.stages import station_by_stage
from hazeline.operators.stations import like_for_like_seasons
from hazeline.operators.weather import compute_adjusted_before_after, fit_city_models
from hazeline.operators.windows import HALF_WIDTH
from hazeline.study import DEFAULT_STUDY, Season, Study


def weakest_improvements(
    readings: DataFrame, events: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Rank each city's stations by mean weather-adjusted change after stage escalations, highest first.

    Each row also includes the fraction of window days covered, the change between the last two seasons, and the
    station's mean PM2.5 under the highest stage for which it has observations.
    """
    escalations = events.filter("stage_to > stage_from")
    changes = (
        compute_adjusted_before_after(readings, escalations, fit_city_models(readings))
        .groupBy("city", "station_id")
        .agg(
            F.count("*").alias("n_events"),
            F.expr("sum(n_before + n_after)").alias("n_days"),
            rounded(F.avg("raw_delta"), 1).alias("raw_change"),
            rounded(F.avg("adjusted_delta"), 1).alias("adjusted_change"),
        )
    )
    ranked = with_ranks(checkpoint(changes), ["city"], "adjusted_change", "station_id")

    latest_year = max(
        (season.year for season in study.seasons), default=study.last_day.year
    )
    previous_mean, latest_mean = (
        F.max(F.when(F.col("season") == Season(year).label, F.col("pm25_mean")))
        for year in (latest_year - 1, latest_year)
    )
    season_changes = (
        like_for_like_seasons(readings, study)
        .groupBy("station_id")
        .agg(rounded(latest_mean - previous_mean, 1).alias("season_change"))
    )
    top_stages = (
        station_by_stage(readings, events, study)
        .filter("n_obs > 0")
        .groupBy("station_id")
        .agg(
            F.max("active_stage").alias("top_stage"),
            F.max_by("pm25_mean", "active_stage").alias("top_stage_mean"),
        )
    )
    return (
        join_on_city(
            ranked, escalations.groupBy("city").agg(F.count("*").alias("n_rises"))
        )
        .join(season_changes, "station_id", "left")
        .join(top_stages, "station_id", "left")
        .selectExpr(
            "city",
            "station_id",
            "n_events",
            f"n_days / ({2 * HALF_WIDTH} * n_rises) AS coverage",
            "raw_change",
            "adjusted_change",
            "season_change",
            "top_stage",
            "top_stage_mean",
            "nvl2(adjusted_change, int(rank), NULL) AS weakest_rank",
        )
    )
