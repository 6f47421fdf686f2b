"""Joins on city that handle skew when one city accounts for much of the data."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.execution import checkpoint

N_SALT_BUCKETS = 256
BROADCAST_ROWS = 50_000


def join_spans(
    df: DataFrame,
    spans: DataFrame,
    how: str = "inner",
    day: str = "obs_date",
    block_days: int = 7,
) -> DataFrame:
    """Range-join each row to the spans (`city`, `span_start`, `span_end`) that contain its date.

    Each span is exploded into the date blocks it overlaps, which makes this an equi-join on city and
    block: rows are compared only with nearby spans, and a large city is distributed across all blocks.
    """
    blocks_expr = f"sequence(unix_date(span_start) div {block_days}, unix_date(span_end) div {block_days})"
    spans_by_block = spans.withColumnRenamed("city", "span_city").selectExpr(
        "*", f"explode({blocks_expr}) AS block"
    )
    join_condition = F.expr(
        f"""city = span_city AND unix_date({day}) div {block_days} = block
            AND {day} >= span_start AND {day} <= span_end"""
    )
    return df.join(spans_by_block, join_condition, how).drop("span_city", "block")


def join_on_city(
    df: DataFrame, city_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join to a lookup with one row per city, allowing adaptive query execution (AQE) to split skewed partitions.

    AQE can't split them when one side reuses its aggregation's shuffle, so the join key is wrapped in a struct.
    """
    keyed_lookup = city_lookup.withColumn("city_key", F.struct("city")).drop("city")
    return (
        df.withColumn("city_key", F.struct("city"))
        .join(keyed_lookup, "city_key", how)
        .drop("city_key")
    )


def expand_to_stations(city_rows: DataFrame, stations: DataFrame) -> DataFrame:
    """Replicate each row for every station (`city`, `station_id`) in its city.

    Both inputs are small relative to the output, so AQE would not detect the skew.
    Stations are salted instead, and each row is replicated only to the salt buckets its city uses.
    """
    salted_stations = stations.withColumn(
        "salt", F.pmod(F.xxhash64("station_id"), N_SALT_BUCKETS)
    )
    city_salts = salted_stations.select("city", "salt").distinct()
    return (
        city_rows.join(city_salts, "city")
        .join(salted_stations, ["city", "salt"])
        .drop("salt")
    )


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it has at most `BROADCAST_ROWS` rows.

    Joins with larger DataFrames rely on AQE skew handling.
    """
    return materialize_and_count_keys(keys)[0]


def split_by_keys(
    df: DataFrame, keys: DataFrame, on: list[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into (unmatched, matched) rows against `keys`; matched is None if `keys` is empty."""
    materialized_keys, n_keys = materialize_and_count_keys(keys)
    if n_keys == 0:
        return df, None
    return df.join(materialized_keys, on, "left_anti"), df.join(
        materialized_keys, on, "left_semi"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def materialize_and_count_keys(keys: DataFrame) -> tuple[DataFrame, int]:
    """Return the checkpointed keys, with a broadcast hint if small enough, and their row count."""
    materialized_keys = checkpoint(keys)
    n_keys = materialized_keys.count()
    if n_keys == 0:
        # limit(0) lets the optimiser detect the empty relation and eliminate joins against it.
        return materialized_keys.limit(0), 0
    return (
        F.broadcast(materialized_keys)
        if n_keys <= BROADCAST_ROWS
        else materialized_keys
    ), n_keys
