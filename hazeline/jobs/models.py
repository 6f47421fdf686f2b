"""Jobs that fit, save and apply the weather models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.measures import WEATHER
from hazeline.operators import improvements, weather
from hazeline.sources.outputs import OutputFolder
from hazeline.sources.tables import Tables

ADJUSTMENT_LABEL = "partial weather adjustment"


def weather_regression(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a linear regression of PM2.5 on temperature, humidity and wind for each city."""
    models = weather.fit_city_models(Tables(spark, data_dir).readings)
    return OutputFolder(spark, out_dir).write_table("city_weather_models", models)


def weather_adjusted_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split: date | None = None,
) -> DataFrame:
    """Train per-station weather models of PM2.5 on dates before `split`, and score dates from `split` onward.

    By default, the last year of the study is the holdout set.
    """
    tables = Tables(spark, data_dir)
    out = OutputFolder(spark, out_dir)
    split = split or date(tables.study.last_day.year, 1, 1)
    models = out.write_table(
        "station_weather_models", weather.fit_station_models(tables.readings, split)
    )
    series = weather.compute_adjusted_series(tables.readings, models, split)
    saved_series = out.write_table(
        "adjusted_series", series.withColumn("adjustment", F.lit(ADJUSTMENT_LABEL))
    )
    model_metadata = {
        "form": weather.STATION_MODEL_FORM,
        "inputs": ", ".join(("station_id", *WEATHER)),
        "trained_before": split,
    }
    metadata_cols = (F.lit(value).alias(name) for name, value in model_metadata.items())
    out.write_csv(
        "model_report",
        weather.compute_residual_diagnostics(saved_series).select(*metadata_cols, "*"),
    )
    return saved_series.drop("adjustment")


def weakest_improvements(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save a ranking of each city's stations by smallest drop in weather-adjusted PM2.5 after a stage escalation."""
    tables = Tables(spark, data_dir)
    ranking = improvements.weakest_improvements(
        tables.readings, tables.events, tables.study
    )
    annotated_ranking = ranking.withColumn(
        "note", F.lit(f"descriptive only; {ADJUSTMENT_LABEL}")
    )
    return (
        OutputFolder(spark, out_dir)
        .write_table("weakest_improvements", annotated_ranking)
        .drop("note")
    )
