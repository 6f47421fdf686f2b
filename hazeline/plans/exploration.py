"""Distributions and trends of the readings, independent of events."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.operators import distributions, sketches, trends
from hazeline.sources.tables import Tables


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, spread and exact quartiles of each measure across the network."""
    return distributions.describe_measures(Tables(spark, data_dir).readings)


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 30-bin histogram of each pollutant and weather measure."""
    return distributions.histograms(Tables(spark, data_dir).readings)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each measure by city, by station and by calendar month."""
    return distributions.box_stats(Tables(spark, data_dir).readings)


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlier days in each station's PM2.5 and PM10 box plots."""
    return distributions.box_outliers(Tables(spark, data_dir).readings)


def tail_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute upper-tail PM2.5 quantiles by station and by stage."""
    tables = Tables(spark, data_dir)
    return distributions.tail_quantiles(tables.readings, tables.events, tables.study)


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly quantiles across the network, with a relative rank error of 0.001."""
    return sketches.approx_measure_quantiles(Tables(spark, data_dir).readings)


def approx_reporting_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly distinct counts of reporting stations and cities, and of stations with extreme days."""
    return sketches.approx_reporting_stations(Tables(spark, data_dir).readings)


def daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's daily PM2.5 and weather, with a one-week trailing average."""
    return trends.daily_trends(Tables(spark, data_dir).readings)


def monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's monthly pollutant and weather means."""
    return trends.monthly_means(Tables(spark, data_dir).readings)


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each calendar month across the years of the study."""
    tables = Tables(spark, data_dir)
    return trends.year_over_year(tables.readings, tables.study)
