"""Exact aggregation of partial counts over high-cardinality keys, most of which are rare.

Map-side combining does not help with rare keys, and shuffling one row per key costs more than computing its count.
Each task therefore hashes its counts into buckets and packs each bucket into a single row. Buckets are then
aggregated by exact key. More buckets mean smaller packed rows, down to one row per count.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm.batches import (
    Columns,
    to_byte_buffer,
    to_binary_array,
    map_partitions,
    lengths_to_offsets,
    run_offsets,
)

# Bytes of counts a task buffers before emitting them or merging them into a bucket's totals.
BUFFER_BYTES = 24 << 20

_PACKED_COUNTS_SCHEMA = (
    "bucket long, scope string, keys binary, lengths binary, counts binary"
)


class PartialCounts(NamedTuple):
    """Partial `counts`, below 2^32, of binary `keys` within a `scope`. Equal keys must have equal `digests`."""

    scope: str
    keys: pa.Array
    digests: np.ndarray
    counts: np.ndarray


def aggregate_partial_counts(
    df: DataFrame,
    count_partition: Callable[[Iterator[pa.RecordBatch]], Iterable[PartialCounts]],
    report: Callable[[str, pa.Array, np.ndarray], Columns],
    schema: str,
    n_buckets: int,
    min_total: int = 1,
    buffer_bytes: int = BUFFER_BYTES,
) -> DataFrame:
    """Sum the partial counts from `count_partition` by scope and key.

    `report` builds the output columns from a scope's keys and totals, for totals of at least `min_total`.
    A task holds only the distinct keys of one bucket at a time, so `n_buckets` should scale with key
    cardinality. `n_buckets` and `buffer_bytes` affect performance only, never the result.
    """
    # Assign the few, equally sized buckets round-robin. Hash partitioning would double the load on some tasks.
    n_tasks = min(
        n_buckets, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    n_buckets += -n_buckets % n_tasks

    def pack_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _pack_by_bucket(partials, n_buckets)
            for partials in _buffer_by_scope(count_partition(batches), buffer_bytes)
        )

    def reduce_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for (_, scope), slices in groupby(
            _split_by_bucket_and_scope(batches), itemgetter(0)
        ):
            keys, totals = _sum_packed_counts(map(itemgetter(1), slices), buffer_bytes)
            if len(frequent_indices := np.flatnonzero(totals >= min_total)):
                yield report(
                    scope, keys.take(frequent_indices), totals[frequent_indices]
                )

    packed_df = map_partitions(df, pack_counts, _PACKED_COUNTS_SCHEMA).repartitionById(
        n_tasks, F.expr(f"int(bucket % {n_tasks})")
    )
    return map_partitions(
        packed_df.sortWithinPartitions("bucket", "scope"), reduce_counts, schema
    )


def _buffer_by_scope(
    partials: Iterable[PartialCounts], buffer_bytes: int
) -> Iterator[list[PartialCounts]]:
    """Buffer partial counts and yield one list per scope on each flush. All scopes share the size limit."""
    buffered, n_bytes = defaultdict(list), 0
    for partial in partials:
        if len(partial.keys):
            buffered[partial.scope].append(partial)
            n_bytes += (
                partial.keys.nbytes + partial.digests.nbytes + partial.counts.nbytes
            )
        if n_bytes > buffer_bytes:
            yield from buffered.values()
            buffered, n_bytes = defaultdict(list), 0
    yield from buffered.values()


def _pack_by_bucket(partials: list[PartialCounts], n_buckets: int) -> Columns:
    scopes, keys, digests, counts = zip(*partials)
    buckets = (np.concatenate(digests) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    order = buckets.argsort(kind="stable")
    bucket_offsets = run_offsets(buckets[order])
    data, offsets = to_byte_buffer(pa.concat_arrays(keys).take(order))
    return {
        "bucket": buckets[order[bucket_offsets[:-1]]].astype(np.int64),
        "scope": pa.repeat(scopes[0], len(bucket_offsets) - 1),
        "keys": to_binary_array(data, offsets[bucket_offsets]),
        "lengths": to_binary_array(np.diff(offsets).astype("<u4"), bucket_offsets),
        "counts": to_binary_array(
            np.concatenate(counts).astype("<u4")[order], bucket_offsets
        ),
    }


def _split_by_bucket_and_scope(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, str], pa.RecordBatch]]:
    """Split each sorted batch of packed counts into slices keyed by bucket and scope."""
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        scopes = batch["scope"]
        for start, end in pairwise(
            run_offsets(buckets, scopes.dictionary_encode().indices.to_numpy())
        ):
            yield (buckets[start], scopes[start].as_py()), batch.slice(
                start, end - start
            )


def _sum_packed_counts(
    batches: Iterable[pa.RecordBatch], buffer_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    partials, n_bytes = [], 0
    for batch in batches:
        if n_bytes > buffer_bytes:
            partials, n_bytes = [_merge_counts(partials)], 0
        data, lengths, counts = (
            to_byte_buffer(batch[name])[0] for name in ("keys", "lengths", "counts")
        )
        partials.append(
            (
                to_binary_array(data, lengths_to_offsets(lengths.view("<u4"))),
                counts.view("<u4"),
            )
        )
        n_bytes += batch.nbytes
    return _merge_counts(partials)


def _merge_counts(
    partials: list[tuple[pa.Array, np.ndarray]],
) -> tuple[pa.Array, np.ndarray]:
    keys, counts = zip(*partials)
    encoded = pa.concat_arrays(keys).dictionary_encode()
    totals = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(
        totals, encoded.indices.to_numpy(), np.concatenate(counts, dtype=np.int64)
    )
    return encoded.dictionary, totals
