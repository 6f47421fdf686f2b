"""Skew-resistant joins and prefix sums."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.execution import checkpoint
from hazeline.functions.columns import coalesce_zero
from hazeline.operators.joins import split_by_keys

SLICES = 4096
# Fraction of rows sampled to estimate per-key row counts when they aren't otherwise known.
SKEW_SAMPLE_FRACTION = 0.02
# Ids with more rows than this are pre-aggregated map-side before any join.
HOT_KEY_THRESHOLD = 256


def join_summary(
    df: DataFrame, summary: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate on the integer `key`, allowing Spark to split skewed partitions.

    Adaptive query execution can't split a join that reuses the aggregate's shuffle, so the two sides
    are joined on the bitwise complement of the key.
    """
    renamed = summary.withColumnRenamed(key, "summary_key")
    return df.join(
        renamed, F.bitwise_not(key) == F.bitwise_not("summary_key"), how
    ).drop("summary_key")


def join_salted(
    df: DataFrame, summary: DataFrame, key: str, count_col: str, salt_source: Column
) -> DataFrame:
    """Left-join `df` to a materialized `summary` with one row per `key` and its approximate row count in `count_col`.

    A key gets one salt for every 1/`SLICES` of the total rows it holds, so fewer than `SLICES` keys get multiple
    salts. Only those hot keys are broadcast. The integer `salt_source` should vary across the rows of a key.
    """
    return _join_salted_by_sizes(
        df,
        summary,
        key,
        summary.select(key, F.col(count_col).alias("count")),
        salt_source,
    )


def join_salted_by_sample(
    df: DataFrame, lookup: DataFrame, key: str, salt_source: Column
) -> DataFrame:
    """Perform a salted left join like `join_salted`, for a `lookup` table without per-key row counts.

    Sampling only determines which keys are salted; every row is joined. `df` is read twice and should be materialized.
    """
    key_counts = checkpoint(
        df.sample(SKEW_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    )
    return _join_salted_by_sizes(df, lookup, key, key_counts, salt_source)


def _join_salted_by_sizes(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    key_counts: DataFrame,
    salt_source: Column,
) -> DataFrame:
    rows_per_salt = (key_counts.agg(F.sum("count")).first()[0] or 0) // SLICES + 1
    n_salts = F.ceil(F.col("count") / rows_per_salt)
    digest = F.xxhash64(key).alias("key_digest")
    hot_keys = (
        key_counts.filter(n_salts > 1)
        .groupBy(digest)
        .agg(F.max(n_salts).alias("n_salts"))
    )

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        with_n_salts = (
            input_df.select("*", digest)
            .join(F.broadcast(hot_keys), "key_digest", "left")
            .fillna({"n_salts": 1})
        )
        return with_n_salts.select(*input_df.columns, salt.alias("salt"))

    replicated_lookup = add_salt(
        lookup, F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1))
    )
    return (
        add_salt(df, F.pmod(salt_source, "n_salts"))
        .join(replicated_lookup, [key, "salt"], "left")
        .drop("salt")
    )


def with_start(
    df: DataFrame,
    key: str,
    id_cols: Sequence[str],
    amount: Column,
    seed: int = 0,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Add `start`, the exclusive prefix sum of `amount` per `key`, in a deterministic pseudorandom row order.

    Rows are bucketed into slices by a hash of `id_cols`. Sums run within each slice and over the slice totals,
    so no task processes an entire key. `df` is read twice and should be materialized. Rows with equal `id_cols`
    must differ in `tie_break`, or a retried task could assign the same start twice.
    """
    sliced = df.withColumn("slice", F.pmod(F.xxhash64(F.lit(seed), *id_cols), SLICES))
    frame_bounds = (Window.unboundedPreceding, -1)
    preceding_slices = (
        Window.partitionBy(key).orderBy("slice").rowsBetween(*frame_bounds)
    )
    preceding_rows = (
        Window.partitionBy(key, "slice")
        .orderBy(*id_cols, *tie_break)
        .rowsBetween(*frame_bounds)
    )
    slice_starts = (
        sliced.groupBy(key, "slice")
        .agg(F.sum(amount).alias("slice_total"))
        .select(
            key,
            "slice",
            coalesce_zero(F.sum("slice_total").over(preceding_slices)).alias(
                "slice_start"
            ),
        )
    )
    local_starts = sliced.withColumn(
        "start_within", coalesce_zero(F.sum(amount).over(preceding_rows))
    )
    return local_starts.join(slice_starts, [key, "slice"]).selectExpr(
        *df.columns, "slice_start + start_within AS start"
    )


def dedup_priority(*tie_break: str) -> Column:
    """Return a row's deduplication priority: `text` byte length, then a hash. The highest-priority row is kept."""
    return F.struct(
        F.octet_length("text").alias("n_bytes"),
        F.xxhash64("text", *tie_break).alias("digest"),
    )


def pre_aggregate_hot_keys(
    df: DataFrame, aggregate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `aggregate_fn` only to rows whose `doc_id` occurs more than `HOT_KEY_THRESHOLD` times.

    Hot keys are detected from the id column alone, so the other rows' texts are neither sorted nor shuffled.
    """
    hot_keys = (
        df.groupBy("doc_id")
        .count()
        .filter(f"doc_id IS NOT NULL AND count > {HOT_KEY_THRESHOLD}")
    )
    other_df, hot_df = split_by_keys(df, hot_keys.select("doc_id"), ["doc_id"])
    return other_df if hot_df is None else other_df.unionByName(aggregate_fn(hot_df))


def fetch_documents(docs: DataFrame, requests: DataFrame, *tie_break: str) -> DataFrame:
    """Return one `requests` row per `doc_id`, with the `docs` row of highest `dedup_priority` as the struct `document`.

    Deduplication reuses the join's ordering, so the texts are shuffled and sorted only once.
    """
    wrapped = docs.select(
        "doc_id",
        F.struct("*").alias("document"),
        dedup_priority(*tie_break).alias("precedence"),
    )
    dedup_aggs = (
        F.max_by("document", "precedence").alias("document"),
        F.max("precedence").alias("precedence"),
    )
    pre_aggregated = pre_aggregate_hot_keys(
        wrapped, lambda hot_df: hot_df.groupBy("doc_id").agg(*dedup_aggs)
    )
    top_row = F.max_by(F.struct(*requests.columns, "document"), "precedence")
    return (
        pre_aggregated.join(requests, "doc_id")
        .groupBy("doc_id")
        .agg(top_row.alias("chosen"))
        .select("chosen.*")
    )


def repeat_documents(
    docs: DataFrame, copy_counts: DataFrame, *tie_break: str
) -> DataFrame:
    """Replicate each document, with all its columns, according to `copy_counts` (`doc_id`, `n_copies` > 0).

    Unlisted documents are dropped. Rows that share an id are deduplicated first, keeping the highest `dedup_priority`.
    """
    fetched = fetch_documents(docs, copy_counts, *tie_break)
    return fetched.select(
        "document", F.explode(F.sequence(F.lit(1), "n_copies"))
    ).select("document.*")
