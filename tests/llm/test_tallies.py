import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hazeline.llm.batches import iter_records
from hazeline.llm.tallies import (
    BUFFER_BYTES,
    PartialCounts,
    _pack_by_bucket,
    _sum_packed_counts,
    aggregate_partial_counts,
)
from tests.comparing import rows

SCHEMA = "scope string, key string, n long"


def run_sum_tallies(df, n_buckets, **options):
    def emit_partial_counts(batches):
        for scope, key, n in iter_records(batches):
            # Use the key length as the hash to force collisions; distinct keys must still be counted separately.
            yield PartialCounts(
                scope, pa.array([key]), np.array([len(key)], np.uint64), np.array([n])
            )

    def build_output_columns(scope, keys, totals):
        return {"scope": pa.repeat(scope, len(keys)), "key": keys, "n": totals}

    return aggregate_partial_counts(
        df, emit_partial_counts, build_output_columns, SCHEMA, n_buckets, **options
    )


@pytest.mark.parametrize(
    "n_buckets, buffer_bytes", [(1, 0), (3, 200), (2**40, BUFFER_BYTES)]
)
def test_totals_match_reference_counts(spark, n_buckets, buffer_bytes):
    rng = random.Random(5)
    keys = ["", "\x00", "a\nb", "é😀", "x" * 20_000, *map(str, range(90))]
    counts = [
        (rng.choice(["", "aa", "b\n"]), rng.choice(keys), rng.randrange(4))
        for _ in range(900)
    ]
    counts += [("aa", "hot", 2**32 - 1)] * 450 + [("alone", "", 7)]
    totals = Counter()
    for scope, key, n in counts:
        totals[scope, key] += n
    result = run_sum_tallies(
        spark.createDataFrame(counts, SCHEMA),
        n_buckets,
        min_total=5,
        buffer_bytes=buffer_bytes,
    )
    assert sorted(rows(result)) == sorted(
        (*key, n) for key, n in totals.items() if n >= 5
    )


def test_bucket_exceeding_buffer_is_aggregated_incrementally():
    def make_batch(index):
        partial_counts = PartialCounts(
            "",
            pa.array(["hot", str(index % 3)]),
            np.zeros(2, np.uint64),
            np.array([2**31, 1]),
        )
        return pa.record_batch(_pack_by_bucket([partial_counts], n_buckets=1))

    keys, totals = _sum_packed_counts(map(make_batch, range(30)), buffer_bytes=100)
    assert dict(zip(keys.to_pylist(), totals)) == {
        b"hot": 30 * 2**31,
        b"0": 10,
        b"1": 10,
        b"2": 10,
    }


def test_buckets_are_evenly_distributed_across_partitions(spark):
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = spark.createDataFrame(
        [("", "x" * length, 1) for length in range(3 * n_partitions)], SCHEMA
    )
    partition_sizes = Counter(
        rows(
            run_sum_tallies(counts, n_buckets=2 * n_partitions + 1).select(
                F.spark_partition_id()
            )
        )
    )
    assert list(partition_sizes.values()) == [3] * n_partitions


def test_empty_table(spark):
    assert rows(run_sum_tallies(spark.createDataFrame([], SCHEMA), n_buckets=4)) == []
