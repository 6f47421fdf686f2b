"""Test that joins return complete results and balanced partitions when one key holds a third of the rows."""

import pytest
from pyspark.sql import functions as F

from hazeline.llm.frames import (
    HOT_KEY_THRESHOLD,
    join_salted,
    join_salted_by_sample,
    repeat_documents,
    pre_aggregate_hot_keys,
)
from tests.comparing import rows
from tests.llm.corpus import with_clashing_columns

N_ROWS, N_TASKS = 30_000, 16


@pytest.fixture(scope="module")
def unaided(spark):
    """Return a session with adaptive query execution and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", N_TASKS)
    return session


def skewed_key(row_id):
    return row_id if row_id % 3 else 0


@pytest.fixture(scope="module")
def skewed(unaided):
    return unaided.range(N_ROWS).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")


def max_partition_rows(df):
    return max(
        n
        for _, n in df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    )


@pytest.mark.parametrize("first_known", [0, 5])
def test_sampled_salted_join_balances_matched_and_unmatched_hot_keys(
    unaided, skewed, first_known
):
    lookup_df = unaided.range(first_known, N_ROWS).selectExpr(
        "id AS key", "-id AS value"
    )
    joined = join_salted_by_sample(skewed, lookup_df, "key", F.xxhash64("id"))
    assert rows(joined, "id", "value") == [
        (i, -skewed_key(i) if skewed_key(i) >= first_known else None)
        for i in range(N_ROWS)
    ]
    assert (
        max_partition_rows(joined)
        < 1.5 * N_ROWS / N_TASKS
        < N_ROWS / 3
        < max_partition_rows(skewed.join(lookup_df, "key", "left"))
    )


def test_salted_join_balances_hot_key_using_aggregated_counts(skewed):
    joined = join_salted(
        skewed, skewed.groupBy("key").count(), "key", "count", F.xxhash64("id")
    )
    assert rows(joined, "id", "count") == [
        (i, 1 if skewed_key(i) else N_ROWS // 3) for i in range(N_ROWS)
    ]
    assert max_partition_rows(joined) < 1.5 * N_ROWS / N_TASKS


def test_sampled_salted_join_handles_empty_input(skewed):
    assert (
        rows(
            join_salted_by_sample(
                skewed.limit(0), skewed.select("key").distinct(), "key", F.col("id")
            )
        )
        == []
    )


def test_pre_aggregates_only_hot_keys(spark):
    cold_key_rows = [(1, "a")] * HOT_KEY_THRESHOLD
    input_df = spark.createDataFrame(
        cold_key_rows + [(2, "b"), (2, None)] * HOT_KEY_THRESHOLD,
        "doc_id long, text string",
    )
    assert rows(pre_aggregate_hot_keys(input_df, lambda hot_df: hot_df.distinct())) == [
        *cold_key_rows,
        (2, None),
        (2, "b"),
    ]


def test_repeat_documents_uses_longest_text_per_id_regardless_of_row_count(spark):
    versions = [None, "", "longest", "short"]
    input_rows = [(1, text) for text in versions] + [
        (i, text) for i in (2, 3, None) for text in versions * HOT_KEY_THRESHOLD
    ]
    docs = with_clashing_columns(
        spark.createDataFrame(input_rows, "doc_id long, text string"),
        "count",
        "precedence",
    )
    copy_counts = spark.createDataFrame([(1, 1), (2, 2)], "doc_id long, n_copies int")
    repeated = repeat_documents(docs, copy_counts)
    assert rows(repeated, "doc_id", "text", "count") == [
        (i, "longest", "clash") for i in (1, 2, 2)
    ]
