"""Exact top-k search by inner product over a pivot-distance index.

Each query first scans the page for its own key, which gives a lower bound (the *floor*) on its k-th score. The
triangle inequality then bounds the scores in each ring using several pivots: the region's centre, the ring's own pivot
and, at each level, the one nearest to the query. The query is routed only to pages with a ring that can reach its
floor. Within a page, a ring's vectors are sorted by distance and split into *annuli*. These are scanned nearest first,
and a query skips any annulus that cannot reach its floor.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Accumulator, Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.execution import checkpoint
from hazeline.llm.batches import Columns, to_list_array, map_partitions, run_offsets
from hazeline.llm.paging import Scanner
from hazeline.llm.pivot_index import (
    PivotIndex,
    Pivots,
    Rings,
    get_cell_ids,
    with_pivot_keys,
)
from hazeline.llm.vectors import (
    NO_FLOOR,
    SCORE_TOLERANCE,
    TopKHits,
    to_padded_matrix,
    row_norms,
    select_top_k_hits,
    score_candidates,
)

ANNULUS_VECTORS = 128
_SORT_COLUMNS = ("key", "distance", "vec_id")
_QUERY_SCHEMA = "vec_id long, vector array<double>, key long, page int, floor long"
_HITS_SCHEMA = "ids array<long>, scores array<long>"


def search(
    index: PivotIndex, queries: DataFrame, k: int, products: Accumulator | None = None
) -> DataFrame:
    """Return the top `k` inner products for each query from `quantize`, as `query_id`, `rank`, `vec_id` and `score`.

    A query never matches its own id, and matches all other vectors if there are fewer than `k`. Ties go to the smaller
    id. Vectors of any length are supported; a returned score that overflows 64 bits raises an error. Other columns are
    ignored, and the result is empty if there are no queries or vectors. `products` counts the inner products computed.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark, paging = queries.sparkSession, index.paging
    if not paging.n_pages:
        return spark.createDataFrame(
            [], "query_id long, rank int, vec_id long, score long"
        )
    directory = spark.sparkContext.broadcast((index.pivots, index.rings, paging))
    scanner_factory = partial(
        _build_page_scanner, directory=directory, k=k, products=products
    )

    keyed_queries = with_pivot_keys(queries, index.pivots, among=paging.keys).select(
        "vec_id", "vector", "key", "distance"
    )
    initial_probes = paging.deal(keyed_queries).withColumn("floor", F.lit(NO_FLOOR))
    initial_hits = checkpoint(
        paging.visit(
            index.entries,
            initial_probes,
            _SORT_COLUMNS,
            scanner_factory,
            f"{_QUERY_SCHEMA}, {_HITS_SCHEMA}",
        )
    )

    plan_scans = partial(_plan_page_scans, directory=directory)
    scan_plan = map_partitions(
        initial_hits.drop("ids", "scores"),
        plan_scans,
        f"{_QUERY_SCHEMA}, pages array<int>",
    )
    remaining_probes = scan_plan.withColumn(
        "page", F.explode(F.array_remove("pages", F.col("page")))
    ).drop("pages")
    remaining_hits = paging.visit(
        index.entries,
        remaining_probes,
        _SORT_COLUMNS,
        scanner_factory,
        f"vec_id long, {_HITS_SCHEMA}",
    )

    hit_lists = remaining_hits.union(initial_hits.select(*remaining_hits.columns))
    hits = hit_lists.selectExpr(
        "vec_id AS query_id", "inline(arrays_zip(ids, scores)) AS (vec_id, score)"
    )
    return select_top_k_hits(hits, k, "query_id").select(
        "query_id", "rank", "vec_id", "score"
    )


def compute_radius_bounds(
    queries: np.ndarray, floors: np.ndarray, pivots: np.ndarray, max_norms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per (query, pivot), the min and max distance from the pivot at which its vectors can reach the floor.

    Such a vector x lies within r of the query q, where r^2 = |q|^2 + max_norm^2 - 2 * floor, so it is at least
    |q - p| - r from its pivot p. Since p is the pivot nearest to x, |x - p| is at most r plus the distance from
    the query to its own nearest pivot. In addition, dot(q, x) <= dot(q, p) + |q| |x - p|.
    """
    query_norms = row_norms(queries)[:, None]
    pivot_norms = row_norms(pivots)
    dot_products = queries @ pivots.T
    distances = np.sqrt(
        np.maximum(query_norms**2 - 2 * dot_products + pivot_norms**2, 0)
    )
    floors = np.where(floors == NO_FLOOR, -np.inf, floors)[:, None]
    relaxed_floors = floors - SCORE_TOLERANCE * (
        1 + (query_norms + max_norms + pivot_norms) ** 2
    )
    radii = np.sqrt(np.maximum(query_norms**2 + max_norms**2 - 2 * relaxed_floors, 0))
    lower = np.maximum(
        distances - radii, (relaxed_floors - dot_products) / np.maximum(query_norms, 1)
    )
    return (
        np.where(query_norms * max_norms < relaxed_floors, np.inf, lower),
        distances.min(axis=1, keepdims=True) + radii,
    )


class Page:
    """A page of vectors, sorted by key and then by distance from the key's pivot."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        keys: np.ndarray,
        distances: np.ndarray,
        pivots: np.ndarray,
    ):
        self.ids = ids
        self.vectors = vectors
        self.keys = keys
        self.distances = distances
        self.pivots = pivots
        self.lengths = row_norms(vectors)
        self.rings = (
            [slice(*bounds) for bounds in pairwise(run_offsets(keys).tolist())]
            if len(keys)
            else []
        )

    def scan(
        self, ids: np.ndarray, queries: np.ndarray, keys: np.ndarray, top_k: TopKHits
    ) -> int:
        """Search for a batch of queries, each in its own ring first. Return the number of inner products computed."""
        n_products = 0
        for is_own_ring in (True, False):
            for ring in self.rings:
                query_rows = np.flatnonzero(
                    (keys == self.keys[ring.start]) == is_own_ring
                )
                for annulus, active_rows in self._annuli(
                    ring, queries, query_rows, top_k
                ):
                    non_self_mask = ids[active_rows, None] != self.ids[annulus]
                    row, column, scores = score_candidates(
                        queries[active_rows],
                        self.vectors[annulus],
                        non_self_mask,
                        top_k.floors[active_rows],
                    )
                    top_k.offer(active_rows[row], self.ids[annulus][column], scores)
                    n_products += non_self_mask.size
        return n_products

    def _annuli(
        self, ring: slice, queries: np.ndarray, query_rows: np.ndarray, top_k: TopKHits
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the ring's annuli nearest first, each with the queries whose current floors it can still reach."""
        pivot = self.pivots[[get_cell_ids(self.keys[ring.start])]]

        def prune_queries(span: slice, rows: np.ndarray) -> np.ndarray:
            lower, upper = compute_radius_bounds(
                queries[rows], top_k.floors[rows], pivot, self.lengths[span].max()
            )
            return rows[
                (lower[:, 0] <= self.distances[span.stop - 1])
                & (upper[:, 0] >= self.distances[span.start])
            ]

        if len(query_rows) and len(query_rows := prune_queries(ring, query_rows)):
            median_distance = np.median(row_norms(queries[query_rows] - pivot))
            annuli = [
                slice(*bounds)
                for bounds in pairwise(
                    [*range(ring.start, ring.stop, ANNULUS_VECTORS), ring.stop]
                )
            ]
            for annulus in sorted(
                annuli,
                key=lambda annulus: abs(
                    self.distances[annulus].mean() - median_distance
                ),
            ):
                if len(active_rows := prune_queries(annulus, query_rows)):
                    yield annulus, active_rows


def _build_page_scanner(
    entries: pa.RecordBatch, directory: Broadcast, k: int, products: Accumulator | None
) -> Scanner:
    pivots = directory.value[0].of_cells

    def unpack(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (
            batch["vec_id"].to_numpy(),
            to_padded_matrix(batch["vector"], pivots.shape[1]),
            batch["key"].to_numpy(),
        )

    page = Page(*unpack(entries), entries["distance"].to_numpy(), pivots)

    def scan(batch: pa.RecordBatch) -> Columns:
        top_k = TopKHits(batch["floor"].to_numpy(), k)
        n_products = page.scan(*unpack(batch), top_k)
        if products is not None:
            products.add(n_products)
        query_rows, ids, scores = top_k.found()
        offsets = np.searchsorted(query_rows, np.arange(len(batch) + 1))
        hits = {
            "floor": top_k.floors,
            "ids": to_list_array(ids, offsets),
            "scores": to_list_array(scores, offsets),
        }
        return {**dict(zip(batch.column_names, batch.columns)), **hits}

    return scan


def _plan_page_scans(
    batches: Iterator[pa.RecordBatch], directory: Broadcast
) -> Iterator[Columns]:
    pivots, rings, paging = directory.value
    rings_by_region = {
        region: np.flatnonzero(rings.region == region)
        for region in np.unique(rings.region)
    }
    for batch in paging.planning_blocks(batches):
        queries = to_padded_matrix(batch["vector"], pivots.centres.shape[1])
        floors = batch["floor"].to_numpy()
        ring_mask = _candidate_ring_mask(
            queries, floors, pivots, rings, get_cell_ids(paging.keys), rings_by_region
        )
        yield {
            **dict(zip(batch.column_names, batch.columns)),
            "pages": paging.pages_holding(ring_mask),
        }


def _candidate_ring_mask(
    queries: np.ndarray,
    floors: np.ndarray,
    pivots: Pivots,
    rings: Rings,
    cells: np.ndarray,
    rings_by_region: dict[int, np.ndarray],
) -> np.ndarray:
    """Return a (query, ring) mask of the rings that can reach the floor. Rings in pruned regions are not tested."""
    max_norms, region_radii = np.array(
        [
            (rings.longest[ring_rows].max(), rings.reach[ring_rows].max())
            for ring_rows in rings_by_region.values()
        ]
    ).T
    region_mask = (
        compute_radius_bounds(
            queries, floors, pivots.centres[list(rings_by_region)], max_norms
        )[0]
        <= region_radii
    )
    ring_mask = np.zeros((len(queries), len(cells)), bool)
    for ring_rows, query_mask in zip(rings_by_region.values(), region_mask.T):
        if query_mask.any():
            ring_pivots = pivots.of_cells[cells[ring_rows]]
            lower, upper = compute_radius_bounds(
                queries[query_mask],
                floors[query_mask],
                ring_pivots,
                rings.longest[ring_rows],
            )
            ring_mask[np.ix_(query_mask, ring_rows)] = (
                lower <= rings.outer[ring_rows]
            ) & (upper >= rings.inner[ring_rows])
    return ring_mask
