"""Exact quantiles and box plots for groups of any size.

Spark's exact `percentile` collects each group in one task. That works for a station, whose row count
is bounded by the calendar, and for most cities, but not for a large city or the whole network.
Network-wide data is always aggregated to value counts, which are then range-partitioned;
only the ranges that contain a target rank are sorted. `split_by_group_size` does the same for cities
above a row threshold, and sorts the others in memory.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.execution import checkpoint
from hazeline.functions.columns import evaluate_once, explode_labelled_rows
from hazeline.functions.numbers import TOLERANCE, quantile
from hazeline.operators.joins import split_by_keys
from hazeline.operators.ordering import materialize_range_slices, with_running_total

IN_MEMORY_ROWS = 250_000

MEDIAN = {"median": 0.5}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Tukey fences: values more than 1.5 * IQR below Q1 or above Q3 are outliers.
FENCES = (
    f"q1 - 1.5D * (q3 - q1) - {TOLERANCE}D AS low_fence",
    f"q3 + 1.5D * (q3 - q1) + {TOLERANCE}D AS high_fence",
)


def describe_bounded(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    quantiles: Mapping[str, float] = MEDIAN,
) -> DataFrame:
    """Compute summary statistics per group and measure, for groups known to fit in memory.

    Returns `n_rows`, `n_values`, `mean`, the sample `std`, `min_value`, `max_value` and the
    linearly interpolated `quantiles`. Statistics ignore nulls.
    """
    return _describe_sorted(
        _sorted(_collect_measures(df, keys, measures), keys, measures), quantiles
    )


def box_plot_bounded(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for each small group and measure with non-null values."""
    return _box_plot_sorted(
        _sorted(_collect_measures(df, keys, measures), keys, measures), keys
    )


def describe_global(
    df: DataFrame, measures: Sequence[str], quantiles: Mapping[str, float] = MEDIAN
) -> DataFrame:
    """Compute the `describe_bounded` statistics over all rows, using the same plan for any input size."""
    return _describe_counts(
        _ordered_value_counts(
            _unpivot_measures(df.withColumn("weight", F.lit(1)), [], measures), []
        ),
        [],
        quantiles,
    )


@dataclass(frozen=True)
class Pools:
    """Measure values split by pool size, where a pool is the set of rows sharing a split key.

    Every group must lie within one pool. `small` stores each measure as an array of values. `large` has
    `measure` and `value` rows weighted by `n_rows`, and is None if no pool exceeds the row threshold.
    """

    small: DataFrame
    large: DataFrame | None
    measures: Sequence[str]

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Pools":
        """Apply `func` to derive grouping columns from the `detail` columns; a row may map to several groups."""
        return Pools(
            func(self.small),
            None if self.large is None else func(self.large),
            self.measures,
        )

    def describe(
        self, keys: Sequence[str], quantiles: Mapping[str, float] = MEDIAN
    ) -> DataFrame:
        """Compute summary statistics with the same schema as `describe_bounded`."""
        small_stats = _describe_sorted(self._sorted_small(keys), quantiles)
        if self.large is None:
            return small_stats
        return small_stats.unionByName(
            _describe_counts(_ordered_value_counts(self.large, keys), keys, quantiles)
        )

    def box_plot(self, keys: Sequence[str]) -> DataFrame:
        """Compute box plot statistics with the same schema as `box_plot_bounded`."""
        small_stats = _box_plot_sorted(self._sorted_small(keys), keys)
        if self.large is None:
            return small_stats
        return small_stats.unionByName(
            _box_plot_counts(_ordered_value_counts(self.large, keys), keys)
        )

    def _sorted_small(self, keys: Sequence[str]) -> DataFrame:
        merged = self.small.groupBy(*keys).agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                F.expr(f"flatten(collect_list({measure})) AS {measure}")
                for measure in self.measures
            ),
        )
        return _sorted(merged, keys, self.measures)


def split_by_group_size(
    readings: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    *,
    detail: Sequence[str] = (),
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    weight: str = "1",
    sizes: DataFrame | None = None,
) -> Pools:
    """Split readings into small and large pools by whether the row count per key exceeds `IN_MEMORY_ROWS`.

    `keys` must be non-null. After the split, `prepare` adds the `detail` columns used for later grouping,
    and each row is counted `weight` times. If either multiplies rows, `sizes` must provide an upper bound
    for each pool as `n_rows`, computed from materialized data.
    """
    if sizes is None:
        sizes = checkpoint(readings.groupBy(*keys).agg(F.count("*").alias("n_rows")))
    oversized = sizes.filter(f"n_rows > {IN_MEMORY_ROWS}")
    small, large = (
        (readings, None)
        if oversized.isEmpty()
        else split_by_keys(readings, oversized, list(keys))
    )

    def prepare_weighted_rows(df: DataFrame) -> DataFrame:
        return prepare(df).selectExpr(*keys, *detail, *measures, f"{weight} AS weight")

    # Repartition by pool key once, so that later groupings within a pool need no further shuffle.
    value_arrays = _collect_measures(
        prepare_weighted_rows(small).repartition(*keys),
        [*keys, *detail, "weight"],
        measures,
    )
    return Pools(
        value_arrays.withColumn(
            "weight", F.expr("explode(array_repeat(1, int(weight)))")
        ),
        (
            None
            if large is None
            else _unpivot_measures(
                prepare_weighted_rows(large), [*keys, *detail], measures
            )
        ),
        measures,
    )


def _unpivot_measures(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    return df.unpivot(
        [*keys, F.col("weight").alias("n_rows")], list(measures), "measure", "value"
    )


def _count_values(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    return values.groupBy(*keys, "measure", "value").agg(
        F.sum("n_rows").alias("n_rows")
    )


def _collect_measures(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        *(F.expr(f"collect_list({m}) AS {m}") for m in measures),
    )


def _sorted(
    value_arrays: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    per_measure = explode_labelled_rows(
        ["measure", "sorted"], {m: [F.sort_array(m)] for m in measures}
    )
    return value_arrays.filter("n_rows > 0").select(*keys, "n_rows", per_measure)


def _with_quantiles(groups: DataFrame, quantiles: Mapping[str, float]) -> DataFrame:
    columns = {
        name: quantile("sorted", fraction) for name, fraction in quantiles.items()
    }
    return groups.withColumns({"n_values": F.expr("bigint(size(sorted))"), **columns})


def _describe_sorted(groups: DataFrame, quantiles: Mapping[str, float]) -> DataFrame:
    sum_of_squares = (
        "aggregate(sorted, 0D, (total, v) -> total + (v - mean) * (v - mean))"
    )
    return (
        _with_quantiles(groups, quantiles)
        .select(
            "*",
            evaluate_once(
                "try_divide(aggregate(sorted, 0D, (a, b) -> a + b), n_values) AS mean"
            ),
        )
        .selectExpr(
            "* EXCEPT (sorted)",
            f"if(n_values > 1, sqrt({sum_of_squares} / (n_values - 1)), NULL) AS std",
            "get(sorted, 0) AS min_value",
            "try_element_at(sorted, -1) AS max_value",
        )
    )


def _box_plot_sorted(groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    box_stats = (
        _with_quantiles(groups, QUARTILES)
        .select("*", evaluate_once(*FENCES))
        .selectExpr(
            "*", "filter(sorted, v -> v >= low_fence AND v <= high_fence) AS kept"
        )
        .selectExpr(
            "*",
            "array_min(kept) AS lowest",
            "array_max(kept) AS highest",
            "size(kept) AS n_inside",
        )
    )
    return _select_box_plot_columns(box_stats, keys)


def _box_plot_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    group_keys = [*keys, "measure"]
    fences = _describe_counts(counts, keys, QUARTILES).selectExpr(
        f"struct({', '.join(group_keys)}) AS box", "n_values", *QUARTILES, *FENCES
    )
    box_stats = (
        counts.withColumn("box", F.struct(*group_keys))
        .join(fences, "box")
        .filter("value >= low_fence AND value <= high_fence")
        .groupBy(*group_keys, "n_values", *QUARTILES)
        .agg(
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            F.sum("n").alias("n_inside"),
        )
    )
    return _select_box_plot_columns(box_stats, keys)


def _ordered_value_counts(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each distinct `value` per group as `n`, and materialize the counts in range-partitioned slices."""
    counts = _count_values(values, keys).selectExpr(
        "*", "if(value IS NULL, 0, n_rows) AS n"
    )
    return materialize_range_slices(counts, [*keys, "measure", "value"])


def _describe_counts(
    counts: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    mean = "try_divide(sum(n * value), sum(n))"
    # Equals sum(n * (value - mean)^2). Spark centres covariances incrementally, so this avoids the
    # catastrophic cancellation of subtracting two large sums in the textbook formula.
    sum_of_squares = (
        f"count(value) * (covar_pop(n * value, value) - {mean} * covar_pop(n, value))"
    )
    group_keys = [*keys, "measure"]
    moments = counts.groupBy(*group_keys).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n").alias("n_values"),
        F.expr(mean).alias("mean"),
        F.expr(f"sqrt(abs(try_divide({sum_of_squares}, sum(n) - 1)))").alias("std"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    contains_target_rank = " OR ".join(
        f"(total_before <= ceil({_quantile_position(fraction)}) AND total_before + slice_total > floor({_quantile_position(fraction)}))"
        for fraction in quantiles.values()
    )
    quantile_values = (
        with_running_total(
            counts, group_keys, "value", "n", only_slices=contains_target_rank
        )
        .groupBy(F.struct(*group_keys).alias("group"))
        .agg(
            *(
                _quantile_from_counts(fraction).alias(name)
                for name, fraction in quantiles.items()
            )
        )
    )
    return (
        moments.withColumn("group", F.struct(*group_keys))
        .join(quantile_values, "group", "left")
        .drop("group")
    )


def _quantile_position(fraction: float) -> str:
    return f"({fraction}D * (group_total - 1))"


def _quantile_from_counts(fraction: float) -> Column:
    position = _quantile_position(fraction)
    lower = f"min(value) FILTER (WHERE running_total > floor({position}))"
    upper = f"min(value) FILTER (WHERE running_total > ceil({position}))"
    return F.expr(
        f"{lower} + max({position} - floor({position})) * ({upper} - {lower})"
    )


def _select_box_plot_columns(box_stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    return box_stats.filter("n_values > 0").selectExpr(
        *keys,
        "measure",
        "n_values",
        *QUARTILES,
        "least(lowest, q1) AS whisker_low",
        "greatest(highest, q3) AS whisker_high",
        "n_values - n_inside AS n_outliers",
    )
