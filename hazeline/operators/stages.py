"""Aggregate readings by the alert stage in effect when they were taken.

Stages are declared when air quality is poor, so a higher mean under a higher stage is expected and
does not measure the stage's effectiveness.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions import calendar
from hazeline.functions.columns import coalesce_zero
from hazeline.functions.numbers import rounded
from hazeline.measures import MEASURES, PM10, PM25, RH, TEMP, WIND
from hazeline.operators.state import city_calendar, in_season, with_stage
from hazeline.operators.stations import pm25_count_and_mean
from hazeline.operators.totals import city_day_totals, pooled_mean, format_mean
from hazeline.study import DEFAULT_STUDY, Study


def stage_summary(
    readings: DataFrame, events: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute in-season pollutant and weather means per city and stage."""
    return (
        _city_day_totals_with_stage(readings, events, study)
        .groupBy("city", "active_stage")
        .agg(
            F.sum("n_rows").alias("n_station_days"),
            F.sum("pm25_n").alias("n_pm25_obs"),
            *(format_mean(pooled_mean(m), m) for m in (PM25, PM10, WIND, TEMP, RH)),
        )
    )


def station_by_stage(
    readings: DataFrame, events: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute in-season mean PM2.5 per station and stage."""
    readings_with_stage = with_stage(in_season(readings, study), events, "active_stage")
    return readings_with_stage.groupBy("station_id", "active_stage").agg(
        *pm25_count_and_mean()
    )


def weather_by_stage(
    readings: DataFrame, events: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Aggregate wind, temperature and humidity per city, season and stage."""
    return (
        _city_day_totals_with_stage(readings, events, study)
        .groupBy("city", "season", "active_stage")
        .agg(
            F.sum("n_rows").alias("n_station_days"),
            F.sum("wind_n").alias("n_wind_obs"),
            format_mean(pooled_mean(WIND), WIND),
            rounded(F.min("wind_min"), 2).alias("wind_min"),
            rounded(F.max("wind_max"), 2).alias("wind_max"),
            format_mean(pooled_mean(TEMP), TEMP),
            format_mean(pooled_mean(RH), RH),
        )
    )


def reporting_by_day(
    readings: DataFrame, events: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the stage and the number of stations reporting PM2.5 for each in-season city-day with readings."""
    return _city_day_totals_with_stage(readings, events, study).selectExpr(
        "city", "obs_date", "season", "active_stage", "pm25_n AS n_stations_pm25"
    )


def stage_exposure(
    readings: DataFrame,
    events: DataFrame,
    stage_names: DataFrame,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Count study days and readings per city for every stage in `stage_names`, including zero counts."""
    calendar_days = city_calendar(readings, study).selectExpr(
        "*", "1L AS n_days", "0L AS n_rows"
    )
    reading_days = city_day_totals(
        readings.filter(calendar.in_study("obs_date", study))
    )
    daily_counts = calendar_days.unionByName(
        reading_days.selectExpr("*", "0L AS n_days")
    )
    exposure = (
        with_stage(daily_counts, events)
        .groupBy("city", "stage")
        .agg(
            F.expr("struct(sum(n_days) AS n_days, sum(n_rows) AS n_rows)").alias(
                "spent"
            )
        )
        .groupBy("city")
        .agg(
            F.expr("map_from_entries(collect_list(struct(stage, spent)))").alias(
                "by_stage"
            ),
            F.expr("sum(if(stage > 0, spent.n_days, 0))").alias("active_days"),
        )
    )
    named_stages = stage_names.agg(
        F.collect_list(F.struct("stage", "stage_label"))
    ).scalar()
    stage_counts = F.try_element_at("by_stage", "stage")
    return (
        exposure.withColumn("named_stages", named_stages)
        .select("*", F.inline("named_stages"))
        .select(
            "city",
            "stage",
            "stage_label",
            coalesce_zero(stage_counts["n_days"]).alias("n_days"),
            coalesce_zero(stage_counts["n_rows"]).alias("n_rows"),
            "active_days",
        )
    )


def _city_day_totals_with_stage(
    readings: DataFrame, events: DataFrame, study: Study
) -> DataFrame:
    """Add the stage to in-season city-day totals. Aggregating first avoids a stage lookup per station."""
    return with_stage(
        in_season(city_day_totals(readings, MEASURES), study), events, "active_stage"
    )
