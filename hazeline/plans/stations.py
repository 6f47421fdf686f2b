"""Comparisons between stations and over time."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.operators import missingness, nearest, stations
from hazeline.sources.tables import Tables


def station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize data completeness, pollution and weather, with one row per station."""
    tables = Tables(spark, data_dir)
    return stations.station_summary(tables.readings, tables.registry)


def monthly_station_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's monthly mean PM2.5 to show the seasonal cycle."""
    tables = Tables(spark, data_dir)
    return stations.monthly_station_mean(tables.readings, tables.study)


def season_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by pollution level within each city and season."""
    tables = Tables(spark, data_dir)
    return stations.season_rankings(tables.readings, tables.study)


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling PM2.5 means over each station's last 7 and 30 rows."""
    return stations.rolling_means(Tables(spark, data_dir).readings)


def like_for_like_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare seasons using October to December only, since the data ends mid-season."""
    tables = Tables(spark, data_dir)
    return stations.like_for_like_seasons(tables.readings, tables.study)


def exceedance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days above 60, 120 and 250 micrograms per cubic meter by station and season."""
    tables = Tables(spark, data_dir)
    return stations.exceedance_counts(tables.readings, tables.study)


def worst_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's ten highest PM2.5 days, including ties."""
    return stations.worst_days(Tables(spark, data_dir).readings)


def station_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the central tendency and spread of both pollutants, plus typical weather, per station."""
    return stations.station_distribution(Tables(spark, data_dir).readings)


def station_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each city's stations by PM2.5 mean, median, spread and peak."""
    return stations.station_leaderboards(Tables(spark, data_dir).readings)


def screen_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify stations to exclude because a measure is missing for a whole year."""
    return missingness.screen_stations(Tables(spark, data_dir).readings)


def replacement_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest eligible replacement for each excluded station."""
    tables = Tables(spark, data_dir)
    return nearest.find_replacement_stations(
        missingness.screen_stations(tables.readings), tables.registry
    )
