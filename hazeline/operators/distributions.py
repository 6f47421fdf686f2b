"""Distribution statistics for each measure: summaries, histograms, box plots and tail quantiles.

Implausible values are included, and wind direction is treated as linear rather than circular.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.columns import explode_labelled_rows, coalesce_zero
from hazeline.functions.numbers import TOLERANCE, rounded
from hazeline.measures import MEASURES, PM25, POLLUTANTS, WEATHER
from hazeline.operators.quantiles import (
    FENCES,
    QUARTILES,
    box_plot_bounded,
    describe_global,
    describe_bounded,
    split_by_group_size,
)
from hazeline.operators.state import in_season, with_stage
from hazeline.study import DEFAULT_STUDY, Study

TAIL_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p95": 0.95}


def describe_measures(
    readings: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute each measure's count, mean, standard deviation, min, max and exact quartiles over all readings."""
    stats = describe_global(
        readings, measures, {"p25": 0.25, "median": 0.5, "p75": 0.75}
    )
    stat_columns = ("mean", "std", "min_value", "p25", "median", "p75", "max_value")
    requested_measures = readings.sparkSession.tvf.explode(F.lit(list(measures))).toDF(
        "measure"
    )
    return requested_measures.join(stats, "measure", "left").select(
        "measure",
        coalesce_zero("n_values").alias("n_values"),
        *(rounded(name, 2).alias(name) for name in stat_columns),
    )


def histograms(
    readings: DataFrame,
    measures: Sequence[str] = (*POLLUTANTS, *WEATHER),
    bins: int = 30,
) -> DataFrame:
    """Count values in equal-width bins from each measure's minimum to its maximum, including empty bins.

    The last bin includes the maximum. A constant measure uses a one-unit range centred on its value.
    """
    ranges = (
        readings.agg(
            explode_labelled_rows(
                ["measure", "low", "high"], {m: [F.min(m), F.max(m)] for m in measures}
            )
        )
        .filter("low IS NOT NULL")
        .selectExpr("*", "if(low = high, 0.5D, 0) AS margin")
        .selectExpr("measure", "low - margin AS low", "high + margin AS high")
    )
    bin_width = f"((high - low) / {bins})"
    bin_no = (
        f"int(least(floor((value - low + {TOLERANCE}) / {bin_width}), {bins - 1}) + 1)"
    )
    bin_counts = (
        readings.select(
            explode_labelled_rows(["measure", "value"], {m: [m] for m in measures})
        )
        .filter("value IS NOT NULL")
        .join(F.broadcast(ranges), "measure")  # Safe to broadcast: one row per measure.
        .groupBy("measure", "low", "high", F.expr(bin_no).alias("bin_no"))
        .count()
        .groupBy("measure", "low", "high")
        .agg(
            F.expr("map_from_entries(collect_list(struct(bin_no, count)))").alias(
                "counts"
            )
        )
    )
    return bin_counts.selectExpr(
        "*", f"explode(sequence(1, {bins})) AS bin_no"
    ).selectExpr(
        "measure",
        "bin_no",
        f"low + (bin_no - 1) * {bin_width} AS bin_start",
        f"if(bin_no = {bins}, high, low + bin_no * {bin_width}) AS bin_end",
        "coalesce(try_element_at(counts, bin_no), 0) AS n_values",
    )


def box_stats(readings: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Compute box plot statistics for each measure per city, per station and per calendar month."""
    groups = explode_labelled_rows(
        ["group_by", "group_key"],
        {"all": [F.lit("all")], "month": [F.expr("lpad(string(month), 2, '0')")]},
    )
    city_stats = (
        split_by_group_size(
            readings.withColumn("month", F.month("obs_date")),
            ["city"],
            measures,
            detail=["month"],
        )
        .transform(lambda rows: rows.select("*", groups))
        .box_plot(["city", "group_by", "group_key"])
    )
    station_stats = box_plot_bounded(readings, ["city", "station_id"], measures)
    return city_stats.unionByName(
        _standardise_group_key(station_stats, "station", "station_id")
    )


def box_outliers(
    readings: DataFrame, measures: Sequence[str] = POLLUTANTS
) -> DataFrame:
    """Return the individual readings outside their station's box plot fences."""
    station_window = Window.partitionBy("station_id", "city")
    probabilities = list(QUARTILES.values())
    with_quartiles = readings.withColumns(
        {
            f"{m}_box": F.percentile(m, probabilities).over(station_window)
            for m in measures
        }
    )
    unpivoted_measures = explode_labelled_rows(
        ["measure", "value", "box"], {m: [m, f"{m}_box"] for m in measures}
    )
    return (
        with_quartiles.select("city", "station_id", "obs_date", unpivoted_measures)
        .selectExpr("*", "box[0] AS q1", "box[2] AS q3")
        .selectExpr("* EXCEPT (box, q1, q3)", *FENCES)
        .filter("value < low_fence OR value > high_fence")
    )


def tail_quantiles(
    readings: DataFrame, events: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute PM2.5 quartiles and upper-tail quantiles per station (all days) and per stage (in-season days)."""
    pm25_readings = readings.filter(F.isnotnull(PM25))
    station_stats = describe_bounded(
        pm25_readings, ["city", "station_id"], [PM25], TAIL_QUANTILES
    )
    add_stage = partial(with_stage, events=events)
    split_readings = split_by_group_size(
        in_season(pm25_readings, study),
        ["city"],
        [PM25],
        detail=["stage"],
        prepare=add_stage,
    )
    stage_stats = split_readings.describe(["city", "stage"], TAIL_QUANTILES)
    return (
        _standardise_group_key(station_stats, "station", "station_id")
        .unionByName(_standardise_group_key(stage_stats, "stage", "stage"))
        .selectExpr(
            "city",
            "group_by",
            "group_key",
            "n_values AS n_obs",
            *TAIL_QUANTILES,
            "p75 - p25 AS iqr",
        )
    )


def _standardise_group_key(stats: DataFrame, group_by: str, key: str) -> DataFrame:
    """Replace the `key` column with the generic `group_by` and `group_key` columns."""
    stat_columns = stats.drop("city", key).columns
    return stats.selectExpr(
        "city",
        f"'{group_by}' AS group_by",
        f"string({key}) AS group_key",
        *stat_columns,
    )
