"""Network-wide estimates from mergeable sketches, computed in one scan without shuffling the readings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions import calendar
from hazeline.measures import MEASURES, PM25
from hazeline.operators.distributions import TAIL_QUANTILES
from hazeline.operators.stations import PM25_EXTREME

# KLL sketches of this size place 99% of estimates within 0.04% of the true rank.
QUANTILE_SKETCH_SIZE = 8192
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
REGISTER_BITS = 14
# Pre-merge each month's sketches in this many tasks, so that no reducer reads a sketch from every map task.
MERGE_BRANCHES = 512


def approx_measure_quantiles(
    readings: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Estimate the quantiles of each measure, per month and overall (period `all`)."""
    sketches = {
        measure: (
            f"kll_sketch_agg_double({measure}, {QUANTILE_SKETCH_SIZE})",
            "kll_merge_agg_double",
        )
        for measure in measures
    }
    estimates = (
        f"kll_sketch_get_quantile_double(sketch, {p}D) AS {q}"
        for q, p in TAIL_QUANTILES.items()
    )
    return (
        _aggregate_sketches_by_period(readings, sketches)
        .unpivot("period", list(measures), "measure", "sketch")
        .selectExpr("*", "kll_sketch_get_n_double(sketch) AS n_values")
        .filter("n_values > 0")
        .selectExpr("* EXCEPT (sketch)", *estimates)
    )


def approx_reporting_stations(
    readings: DataFrame, threshold: float = PM25_EXTREME
) -> DataFrame:
    """Estimate distinct stations and cities reporting PM2.5, and stations above `threshold`, per month and overall."""
    distinct_exprs = {
        "n_stations": "station_id",
        "n_cities": "city",
        "n_extreme_stations": f"if({PM25} > {threshold}, station_id, NULL)",
    }
    sketches = {
        name: (f"hll_sketch_agg({expr}, {REGISTER_BITS})", "hll_union_agg")
        for name, expr in distinct_exprs.items()
    }
    period_sketches = _aggregate_sketches_by_period(
        readings.filter(F.isnotnull(PM25)), {"n_obs": ("count(*)", "sum"), **sketches}
    )
    return period_sketches.withColumns(
        {name: F.hll_sketch_estimate(name) for name in distinct_exprs}
    )


def _aggregate_sketches_by_period(
    readings: DataFrame, sketches: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Build and merge sketches per month and overall.

    `sketches` maps each output column to its SQL build expression and the name of its merge function.
    """
    merge_exprs = [
        F.expr(f"{merge_func}({name}) AS {name}")
        for name, (_, merge_func) in sketches.items()
    ]
    return (
        readings.withColumn("branch", F.spark_partition_id() % MERGE_BRANCHES)
        .groupBy(calendar.month_start("obs_date").alias("month"), "branch")
        .agg(
            *(
                F.expr(f"{build_expr} AS {name}")
                for name, (build_expr, _) in sketches.items()
            )
        )
        .groupBy("month")
        .agg(*merge_exprs)
        .rollup("month")
        .agg(*merge_exprs)
        .select(
            F.coalesce(calendar.year_month("month"), F.lit("all")).alias("period"),
            *sketches,
        )
    )
