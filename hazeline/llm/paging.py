"""Partition keyed vectors into pages of bounded size and scan each page with blocks of queries."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm.batches import (
    Columns,
    to_list_array,
    map_partitions,
    lengths_to_offsets,
    run_offsets,
)

PAGE_BYTES = 32 << 20
MIN_PAGE_ROWS = 2048
QUERIES_PER_BLOCK = 1024
# Approximate number of entries in each matrix used to route queries to pages.
PLAN_ENTRIES = 1 << 21

Scanner = Callable[[pa.RecordBatch], Columns]


@dataclass(frozen=True)
class Paging:
    """A partitioning of keyed rows into pages of about `page_rows` rows.

    Each of the `keys` covers a contiguous range beginning at its offset in `starts`, and a row's position in that
    range is a hash of its id. Small keys therefore share a page, while a hot key, even one repeated vector,
    spans many pages. The caller must ensure that key cardinality is low.
    """

    keys: np.ndarray
    starts: np.ndarray
    page_rows: int
    n_tasks: int

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        keys: np.ndarray,
        counts: np.ndarray,
        n_dims: int,
        page_bytes: int,
    ) -> "Paging":
        """Plan pages of at most `page_bytes`, using smaller pages if needed for enough parallelism."""
        n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        page_rows = min(
            max(int(counts.sum()) // n_tasks + 1, MIN_PAGE_ROWS),
            max(page_bytes // (8 * n_dims + 8), 1),
        )
        return cls(keys, lengths_to_offsets(counts), page_rows, n_tasks)

    @property
    def n_pages(self) -> int:
        return -(-int(self.starts[-1]) // self.page_rows)

    def deal(self, df: DataFrame) -> DataFrame:
        """Add a `page` column derived from each row's `key` and `vec_id`."""
        key_ranges = pa.table(
            {
                "key": self.keys,
                "start": self.starts[:-1],
                "n_rows": np.diff(self.starts),
            }
        )
        page_expr = f"int((start + pmod(xxhash64(vec_id), n_rows)) div {self.page_rows}) AS page"
        return df.join(
            F.broadcast(df.sparkSession.createDataFrame(key_ranges)), "key"
        ).selectExpr(*df.columns, page_expr)

    def planning_blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Split query batches into blocks small enough to evaluate against all keys and pages."""
        n_rows = min(
            PLAN_ENTRIES // max(len(self.keys), self.n_pages, 1) + 1, QUERIES_PER_BLOCK
        )
        return (
            batch.slice(start, n_rows)
            for batch in batches
            for start in range(0, len(batch), n_rows)
        )

    def pages_holding(self, key_mask: np.ndarray) -> pa.Array:
        """List the pages that contain a selected key for each row of `key_mask`, which has one column per key."""
        page_bounds = np.minimum(
            np.arange(self.n_pages + 1) * self.page_rows, self.starts[-1]
        )
        first_key = np.searchsorted(self.starts, page_bounds[:-1], "right") - 1
        end_key = np.searchsorted(self.starts, page_bounds[1:])
        prefix_counts = np.pad(key_mask.cumsum(axis=1), ((0, 0), (1, 0)))
        page_mask = prefix_counts[:, end_key] > prefix_counts[:, first_key]
        return to_list_array(
            np.nonzero(page_mask)[1].astype(np.int32),
            lengths_to_offsets(page_mask.sum(axis=1)),
        )

    def visit(
        self,
        vectors: DataFrame,
        queries: DataFrame,
        order: Sequence[Column | str],
        make_scanner: Callable[[pa.RecordBatch], Scanner],
        schema: str,
    ) -> DataFrame:
        """Build one scanner per `page` from its vectors sorted by `order`, then stream its queries through in blocks."""
        combined = vectors.withColumn("is_visitor", F.lit(0)).unionByName(
            queries.withColumn("is_visitor", F.lit(1)), allowMissingColumns=True
        )
        partitioned = combined.repartitionById(
            max(min(self.n_pages, self.n_tasks), 1), "page"
        )

        def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for _, chunks in groupby(
                _iter_page_runs(batches), key=lambda chunk: chunk["page"][0].as_py()
            ):
                vector_chunks, scanner = [], None
                for chunk in chunks:
                    if chunk["is_visitor"][0].as_py():
                        scanner = scanner or make_scanner(
                            pa.concat_batches(vector_chunks or [chunk.slice(0, 0)])
                        )
                        yield from (
                            scanner(chunk.slice(start, QUERIES_PER_BLOCK))
                            for start in range(0, len(chunk), QUERIES_PER_BLOCK)
                        )
                    else:
                        vector_chunks.append(chunk)

        return map_partitions(
            partitioned.sortWithinPartitions("page", "is_visitor", *order),
            scan_partition,
            schema,
        )


def _iter_page_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in pairwise(
            run_offsets(batch["page"].to_numpy(), batch["is_visitor"].to_numpy())
        ):
            yield batch.slice(start, end - start)
