"""Baselines that estimate how much of a before/after change would have occurred without the event."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.operators import baselines, levels, weather
from hazeline.operators.synthetic_control import synthetic_control
from hazeline.sources.tables import Tables


def weather_adjusted_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's change around an event, with and without weather adjustment."""
    tables = Tables(spark, data_dir)
    return weather.compute_adjusted_before_after(
        tables.readings, tables.events, weather.fit_city_models(tables.readings)
    )


def placebo_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each event's change against placebo dates on which no order was issued."""
    tables = Tables(spark, data_dir)
    return baselines.placebo_benchmark(tables.readings, tables.events)


def matched_day_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's event-day PM2.5 with the non-event day that has the most similar weather."""
    tables = Tables(spark, data_dir)
    return baselines.matched_day_baseline(tables.readings, tables.events)


def synthetic_control_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each post-event week with a synthetic control of event-free periods with similar pre-trends."""
    tables = Tables(spark, data_dir)
    return synthetic_control(tables.readings, tables.events)


def coverage_adjusted_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's daily PM2.5, adjusted for which stations reported that day."""
    return levels.coverage_adjusted_levels(Tables(spark, data_dir).readings)
