"""A pivot-distance index: each vector is keyed by its nearest pivot and its distance from it (Jagadish et al., 2005).

The index uses about sqrt(n) pivots for n vectors, in two levels. Each vector is assigned to the *region* of its
nearest centre, then to the *cell* of the nearest pivot in that region. Cells are split into *rings* of doubling radius.
Pages store the inner rings of all cells first, so outliers share a few pages and don't widen the bounds of the rest.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.execution import checkpoint
from hazeline.llm.batches import (
    Columns,
    map_partitions,
    lengths_to_offsets,
    rebatch_by_group,
)
from hazeline.llm.paging import PAGE_BYTES, Paging
from hazeline.llm.vectors import to_padded_matrix, row_norms, get_max_dimension

# The pivots and one row per ring are broadcast, so their size is capped.
MAX_PIVOTS = 1 << 17
MAX_PIVOT_BYTES = 64 << 20
RINGS_PER_CELL = 24
SAMPLE_PER_PIVOT, REFINEMENTS = 32, 4
# A skewed region gets at most this multiple of the average number of pivots per region.
MAX_CROWDING = 4
CELL_BITS = 32


@dataclass(frozen=True)
class Pivots:
    """Region `centres` and the pivots grouped `by_region`. Cell ids are consecutive across all regions."""

    centres: np.ndarray
    by_region: list[np.ndarray]

    @cached_property
    def of_cells(self) -> np.ndarray:
        return np.concatenate(self.by_region)

    def locate(self, vectors: np.ndarray) -> Columns:
        regions = _nearest_pivots(vectors, self.centres)
        cells = np.empty(len(vectors), np.int64)
        cell_offsets = lengths_to_offsets([len(pivots) for pivots in self.by_region])
        for region in np.unique(regions):
            in_region = regions == region
            cells[in_region] = cell_offsets[region] + _nearest_pivots(
                vectors[in_region], self.by_region[region]
            )
        distances = row_norms(vectors - self.of_cells[cells])
        rings = np.log2(1 + distances).astype(np.int64).clip(max=RINGS_PER_CELL - 1)
        return {
            "key": rings << CELL_BITS | cells,
            "distance": distances,
            "region": regions,
            "centre_distance": row_norms(vectors - self.centres[regions]),
        }


class Rings(NamedTuple):
    """Per-key statistics: region, `inner` and `outer` radius, max norm (`longest`), max centre distance (`reach`)."""

    region: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray
    reach: np.ndarray


@dataclass(frozen=True)
class PivotIndex:
    """The index `entries` (`vec_id`, `vector`, `key`, `distance`, `page`) and their bounded-size directory."""

    pivots: Pivots
    rings: Rings
    paging: Paging
    entries: DataFrame


def build_index(
    vectors: DataFrame, n_pivots: int | None = None, page_bytes: int = PAGE_BYTES
) -> PivotIndex:
    """Build an index over the output of `quantize`, which may be empty. Shorter vectors are zero-padded.

    Pivots are k-means centroids fitted on about `SAMPLE_PER_PIVOT` sampled vectors each. They affect search speed
    but never results. A skewed cell, even one of identical vectors, is spread over many pages and tasks.
    """
    dimension = get_max_dimension(vectors)
    n_vectors = vectors.count()
    n_pivots = min(
        n_pivots or math.isqrt(n_vectors) + 1,
        MAX_PIVOTS,
        MAX_PIVOT_BYTES // (8 * dimension) + 1,
    )
    pivots = _fit_pivots(vectors, dimension, n_pivots, n_vectors)
    entries = checkpoint(with_pivot_keys(vectors, pivots))

    ring_aggs = (
        F.max("region"),
        F.min("distance"),
        F.max("distance"),
        F.max("length"),
        F.max("centre_distance"),
    )
    directory = (
        entries.groupBy("key").agg(F.count("*"), *ring_aggs).toArrow().sort_by("key")
    )
    keys, counts, *ring_stats = (column.to_numpy() for column in directory)
    paging = Paging.of(vectors.sparkSession, keys, counts, dimension, page_bytes)
    return PivotIndex(
        pivots,
        Rings(*ring_stats),
        paging,
        paging.deal(entries.select("vec_id", "vector", "key", "distance")),
    )


def with_pivot_keys(
    vectors: DataFrame, pivots: Pivots, among: np.ndarray | None = None
) -> DataFrame:
    """Add the `Pivots.locate` columns. If sorted keys `among` are given, other keys map to the next (or last) one."""
    pivots_broadcast = vectors.sparkSession.sparkContext.broadcast((pivots, among))

    def assign_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pivots, allowed_keys = pivots_broadcast.value
        for batch in batches:
            key_columns = dict(
                pivots.locate(
                    to_padded_matrix(batch["vector"], pivots.centres.shape[1])
                )
            )
            if allowed_keys is not None:
                key_columns["key"] = allowed_keys.take(
                    np.searchsorted(allowed_keys, key_columns["key"]), mode="clip"
                )
            yield {**dict(zip(batch.column_names, batch.columns)), **key_columns}

    key_schema = "key long, distance double, region int, centre_distance double"
    input_df = vectors.select("vec_id", "vector", "length")
    return map_partitions(
        input_df,
        assign_keys,
        f"vec_id long, vector array<double>, length double, {key_schema}",
    )


def get_cell_ids(keys: np.ndarray) -> np.ndarray:
    return keys & (1 << CELL_BITS) - 1


def _fit_pivots(
    vectors: DataFrame, dimension: int, n_pivots: int, n_vectors: int
) -> Pivots:
    """Fit the small set of region centres on the driver, then each region's pivots on the executors."""
    n_regions = math.isqrt(n_pivots)
    sample_hash = F.xxhash64("vec_id", F.lit("pivots"))
    centre_sample = (
        vectors.orderBy(sample_hash).limit(n_regions * SAMPLE_PER_PIVOT).toArrow()
    )
    centres = (
        _k_means(to_padded_matrix(centre_sample["vector"], dimension), n_regions)
        if len(centre_sample)
        else np.zeros((1, dimension))
    )
    by_region = list(centres[:, None])

    sample_df = vectors.filter(
        F.pmod(sample_hash, max(n_vectors, 1)) < n_pivots * SAMPLE_PER_PIVOT
    )
    sample_rank = (
        F.row_number()
        .over(Window.partitionBy("region").orderBy(sample_hash))
        .alias("place")
    )
    ranked_df = with_pivot_keys(sample_df, Pivots(centres, by_region)).select(
        "region", "vector", sample_rank
    )
    capped_df = ranked_df.filter(
        F.col("place") <= MAX_CROWDING * SAMPLE_PER_PIVOT * n_pivots // n_regions
    )

    def fit_region_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, offsets in rebatch_by_group(batches, ["region"]):
            region_samples = np.split(
                to_padded_matrix(batch["vector"], dimension), offsets[1:-1]
            )
            pivot_bytes = [
                _k_means(sample, -(-len(sample) // SAMPLE_PER_PIVOT)).tobytes()
                for sample in region_samples
            ]
            yield {"region": batch["region"].take(offsets[:-1]), "pivots": pivot_bytes}

    sorted_df = capped_df.sortWithinPartitions("region", "place")
    for region, pivots in map_partitions(
        sorted_df, fit_region_pivots, "region int, pivots binary"
    ).collect():
        by_region[region] = np.frombuffer(pivots).reshape(-1, dimension)
    return Pivots(centres, by_region)


def _k_means(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Run k-means with farthest-first initialisation, so that small clusters also get a pivot."""
    seeds = []
    min_distances = np.full(len(sample), np.inf)
    while len(seeds) < n_pivots and min_distances.any():
        seeds.append(sample[min_distances.argmax()])
        min_distances = np.minimum(min_distances, row_norms(sample - seeds[-1]))
    pivots = np.array(seeds)
    for _ in range(REFINEMENTS):
        labels = _nearest_pivots(sample, pivots)
        pivots = np.array(
            [sample[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return pivots


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return (row_norms(pivots) ** 2 - 2 * vectors @ pivots.T).argmin(axis=1)
