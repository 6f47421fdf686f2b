"""Distributed ranks and running totals over groups of any size.

A window function sorts each group in a single task. Instead, rows are range-partitioned into slices,
the window runs within each slice, and offsets come from one-row summaries of the preceding slices.
Partition boundaries are sampled, so the slices are checkpointed before being read twice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hazeline.execution import checkpoint
from hazeline.functions.columns import coalesce_zero


def with_ranks(
    df: DataFrame,
    keys: Sequence[str],
    score_col: str,
    tiebreak_col: str,
    num_slices: int | None = None,
) -> DataFrame:
    """Rank rows within each group by `score_col`, descending with nulls last.

    Adds `place` (1, 2, 3, with ties ordered by `tiebreak_col`), `rank` (1, 1, 3) and `dense_rank`
    (1, 1, 2). A long run of tied scores can span multiple slices.
    """
    score_desc = F.desc_nulls_last(score_col)
    slice_window = Window.partitionBy(*keys, "slice")
    local_ranks = checkpoint(
        _assign_range_slices(
            df, [*keys, score_desc, tiebreak_col], num_slices
        ).withColumns(
            {
                "place": F.row_number().over(
                    slice_window.orderBy(score_desc, tiebreak_col)
                ),
                "rank": F.rank().over(slice_window.orderBy(score_desc)),
                "dense_rank": F.dense_rank().over(slice_window.orderBy(score_desc)),
            }
        )
    )

    group_window = Window.partitionBy(*keys).orderBy("slice")
    preceding_window = _preceding_slices_window(keys)
    slice_summaries = local_ranks.groupBy(*keys, "slice").agg(
        F.count("*").alias("n_rows"),
        F.max("dense_rank").alias("n_scores"),
        F.max("rank").alias("last_rank"),
        F.min_by(F.struct(score_col), "place").alias("first_score"),
        F.max_by(F.struct(score_col), "place").alias("last_score"),
    )
    new_score_count = F.expr("n_scores - int(continues_tie)")
    last_tie_start = F.when(new_score_count > 0, F.expr("rows_before + last_rank"))
    offsets = (
        slice_summaries.withColumn(
            "continues_tie",
            F.equal_null("first_score", F.lag("last_score").over(group_window)),
        )
        .withColumn(
            "rows_before", coalesce_zero(F.sum("n_rows").over(preceding_window))
        )
        .select(
            *keys,
            "slice",
            "continues_tie",
            "rows_before",
            coalesce_zero(F.sum(new_score_count).over(preceding_window)).alias(
                "scores_before"
            ),
            F.max(last_tie_start).over(preceding_window).alias("open_tie_rank"),
        )
    )
    return _join_slice_offsets(local_ranks, offsets, keys).selectExpr(
        *df.columns,
        "rows_before + place AS place",
        "if(continues_tie AND rank = 1, open_tie_rank, rows_before + rank) AS rank",
        "scores_before + dense_rank - int(continues_tie) AS dense_rank",
    )


def materialize_range_slices(
    df: DataFrame, order: Sequence[str], num_slices: int | None = None
) -> DataFrame:
    """Range-partition by `order`, add the partition ID as `slice` and checkpoint the result."""
    return checkpoint(_assign_range_slices(df, order, num_slices))


def with_running_total(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: str,
    value_col: str,
    only_slices: str = "true",
) -> DataFrame:
    """Add the `running_total` and `group_total` of `value_col`. The `order` column must be unique per group.

    `sliced_df` must come from `materialize_range_slices`. Only slices matching `only_slices`, a SQL
    predicate on `total_before`, `slice_total` and `group_total`, are sorted and returned.
    """
    offsets = (
        sliced_df.groupBy(*keys, "slice")
        .agg(F.sum(value_col).alias("slice_total"))
        .select(
            "*",
            coalesce_zero(
                F.sum("slice_total").over(_preceding_slices_window(keys))
            ).alias("total_before"),
            F.sum("slice_total").over(Window.partitionBy(*keys)).alias("group_total"),
        )
    )
    cumulative_window = (
        Window.partitionBy(*keys, "slice")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_total = F.col("total_before") + F.sum(value_col).over(cumulative_window)
    filtered_df = _join_slice_offsets(sliced_df, offsets.filter(only_slices), keys)
    return filtered_df.select(
        *sliced_df.columns, running_total.alias("running_total"), "group_total"
    )


def _assign_range_slices(
    df: DataFrame, order: Sequence[Column | str], num_slices: int | None
) -> DataFrame:
    """Range-partition by `order` and add the partition ID as `slice`. By default AQE picks the partition count."""
    partitioned_df = (
        df.repartitionByRange(num_slices, *order)
        if num_slices
        else df.repartitionByRange(*order)
    )
    return partitioned_df.withColumn("slice", F.spark_partition_id())


def _preceding_slices_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _join_slice_offsets(
    df: DataFrame, offsets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join offsets on the group keys and slice, using a struct join key to make the join null-safe."""
    slice_key = F.struct(*keys, "slice")
    keyed_offsets = offsets.withColumn("slice_key", slice_key).drop(*keys, "slice")
    return df.withColumn("slice_key", slice_key).join(keyed_offsets, "slice_key")
