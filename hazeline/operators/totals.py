"""Pre-aggregated counts and sums that replace raw readings in downstream joins and roll-ups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.columns import ColumnOrName
from hazeline.functions.numbers import rounded
from hazeline.measures import SHORT_NAMES, WIND


def total_columns(measures: Sequence[str]) -> list[Column]:
    """Return aggregate expressions for `n_rows` and each measure's `_n`, `_sum`, `_min` and `_max` (e.g. `pm25_n`)."""
    aggregates_by_suffix = {"n": "count", "sum": "sum", "min": "min", "max": "max"}
    return [
        F.count("*").alias("n_rows"),
        *(
            F.expr(f"{aggregate}({measure}) AS {SHORT_NAMES[measure]}_{suffix}")
            for measure in measures
            for suffix, aggregate in aggregates_by_suffix.items()
        ),
    ]


def totals(
    readings: DataFrame, keys: Sequence[ColumnOrName], measures: Sequence[str]
) -> DataFrame:
    """Group readings by `keys` and compute the `total_columns` aggregates."""
    return readings.groupBy(*keys).agg(*total_columns(measures))


def city_day_totals(readings: DataFrame, measures: Sequence[str] = ()) -> DataFrame:
    """Aggregate readings to one row of totals per city and date, regardless of the number of stations."""
    return totals(readings, ["city", "obs_date"], measures)


def distinct_stations(readings: DataFrame) -> DataFrame:
    """Return the distinct city and station pairs in the readings."""
    return readings.select("city", "station_id").distinct()


def station_counts(readings: DataFrame) -> DataFrame:
    """Count the distinct stations with readings in each city."""
    return readings.groupBy("city").agg(
        F.count_distinct("station_id").alias("n_stations")
    )


def mean_from_totals(measure: str) -> Column:
    """Compute a measure's mean from the sum and count in one pre-aggregated row."""
    prefix = SHORT_NAMES[measure]
    return F.try_divide(f"{prefix}_sum", f"{prefix}_n")


def pooled_mean(measure: str, weight: str = "1") -> Column:
    """Return an aggregate expression for the pooled mean of pre-aggregated rows, each weighted by `weight`."""
    prefix = SHORT_NAMES[measure]
    return F.expr(
        f"try_divide(sum({weight} * {prefix}_sum), sum({weight} * {prefix}_n))"
    )


def mean_name(measure: str) -> str:
    return f"{SHORT_NAMES[measure]}_mean"


def format_mean(mean: Column, measure: str) -> Column:
    """Round and alias a mean for reporting: wind to 2 decimals, other measures to 1."""
    return rounded(mean, 2 if measure == WIND else 1).alias(mean_name(measure))
