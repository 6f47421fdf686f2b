"""Hard negative mining with norm bucketing and coordinate pruning (based on Teflioudi et al., 2015).

An inner product is the product of two norms and a cosine. Vectors are sorted by descending norm and split into
*buckets*, each with a sorted list of normalized values per coordinate. Dividing an anchor's score threshold by
the two norms gives its cosine threshold for a bucket. If that exceeds 1, the bucket is skipped; entire pages are
pruned the same way. Otherwise it defines a feasible range in the list of each of the anchor's largest (*focus*)
coordinates. Only vectors within all these ranges are candidates, and they are scored exactly.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.execution import checkpoint
from hazeline.llm.batches import Columns, to_list_array, map_partitions
from hazeline.llm.paging import PAGE_BYTES, Paging, Scanner
from hazeline.llm.vectors import (
    NO_FLOOR,
    OVERFLOW_SENTINEL,
    SCORE_TOLERANCE,
    TopKHits,
    to_padded_matrix,
    row_norms,
    select_top_k_hits,
    score_candidates,
    get_max_dimension,
)

BUCKET_VECTORS = 512
# The highest-norm vectors are broadcast and scanned first, to raise each anchor's score floors before the shuffle.
SEED_BYTES = 1 << 20
# Pages are ordered by shelf (a hash partition of the label, for same-label searches only), then by norm class.
SHELVES, LENGTH_CLASSES = 1024, 256


class Rows(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch | pa.Table, width: int) -> "Rows":
        return cls(
            rows["vec_id"].to_numpy(),
            rows["label"].to_numpy(),
            to_padded_matrix(rows["vector"], width),
        )


class Bucket:
    """Vectors of similar norm, with per-coordinate sorted `lists` and each vector's positions in them (`places`)."""

    # Normalized coordinates lie in [-1, 1]. Offsetting each list by this stride lets one search cover all of them.
    STRIDE = 4

    def __init__(self, rows: Rows):
        self.rows, norms = rows, row_norms(rows.vectors)
        self.shortest = norms.min()
        self.longest = norms.max()
        coordinates = rows.vectors.T / np.maximum(norms, 1)
        order = coordinates.argsort(axis=1)
        offsets = self.STRIDE * np.arange(len(coordinates))[:, None]
        self.lists = (np.take_along_axis(coordinates, order, axis=1) + offsets).ravel()
        self.places = np.empty(order.shape, np.int16)
        np.put_along_axis(self.places, order, np.arange(len(norms)), axis=1)

    def cosines_needed(
        self, anchor_norms: np.ndarray, floors: np.ndarray
    ) -> np.ndarray:
        """Return cosine thresholds, using the bucket's max norm for positive floors and its min norm otherwise."""
        norm_products = anchor_norms * np.where(floors > 0, self.longest, self.shortest)
        return (floors - 0.5) / np.maximum(
            norm_products, SCORE_TOLERANCE
        ) - SCORE_TOLERANCE

    def candidates(
        self, focus: np.ndarray, angles: np.ndarray, cosines: np.ndarray
    ) -> np.ndarray:
        """Return an (anchors, vectors) mask of the vectors within the feasible range of every `focus` coordinate.

        An anchor's `angles` to those axes differ from a match's by at most the angle between the two vectors.
        """
        max_angle = np.arccos(np.maximum(cosines, -1))[:, None]
        lower = np.cos(np.minimum(angles + max_angle, np.pi))
        upper = np.cos(np.maximum(angles - max_angle, 0))
        bounds = np.searchsorted(
            self.lists,
            self.STRIDE * focus + [lower - SCORE_TOLERANCE, upper + SCORE_TOLERANCE],
        )
        start, end = (bounds - focus * len(self.rows.ids)).astype(np.int16)
        is_candidate = np.ones((len(focus), len(self.rows.ids)), bool)
        for i in range(focus.shape[1]):
            positions = self.places[focus[:, i]]
            is_candidate &= (positions >= start[:, [i]]) & (positions < end[:, [i]])
        return is_candidate


@dataclass(frozen=True)
class Probe:
    """A top-`k` search per anchor and score band, over rows with either the same label or a different one."""

    k: int
    same_label: bool
    width: int
    n_focus: int

    def buckets(self, rows: pa.RecordBatch | pa.Table) -> list[Bucket]:
        starts = range(0, len(rows), BUCKET_VECTORS)
        return [
            Bucket(Rows.of(rows.slice(start, BUCKET_VECTORS), self.width))
            for start in starts
        ]

    def scan(
        self,
        buckets: list[Bucket],
        anchors: Rows,
        floors: np.ndarray,
        ceilings: np.ndarray,
    ) -> TopKHits:
        """Find the top hits. `floors` and `ceilings` have shape (anchors, bands); search indices are row-major."""
        top_k = TopKHits(floors.ravel(), self.k)
        norms = row_norms(anchors.vectors)
        n_bands = floors.shape[1]
        unit_vectors = anchors.vectors / np.maximum(norms, 1)[:, None]
        focus = np.argsort(-np.abs(unit_vectors), axis=1)[:, : self.n_focus]
        angles = np.arccos(np.take_along_axis(unit_vectors, focus, axis=1).clip(-1, 1))
        for bucket in buckets:
            min_scores = top_k.floors.reshape(floors.shape).min(axis=1)
            cosines = bucket.cosines_needed(norms, min_scores)
            active = np.flatnonzero(cosines <= 1)
            is_candidate = bucket.candidates(
                focus[active], angles[active], cosines[active]
            )
            is_candidate &= (
                anchors.labels[active, None] == bucket.rows.labels
            ) == self.same_label
            row, column, scores = score_candidates(
                anchors.vectors[active],
                bucket.rows.vectors,
                is_candidate,
                min_scores[active],
            )
            anchor_idx = active[row]
            ids = bucket.rows.ids[column]
            hit, band = np.nonzero(
                (scores[:, None] <= ceilings[anchor_idx])
                & (ids != anchors.ids[anchor_idx])[:, None]
            )
            top_k.offer(anchor_idx[hit] * n_bands + band, ids[hit], scores[hit])
        return top_k


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    n_positives: int = 5,
    n_negatives: int = 10,
    band_percent: tuple[int, int] = (30, 90),
    n_focus: int = 4,
    page_bytes: int = PAGE_BYTES,
) -> DataFrame:
    """Mine triplets for contrastive training. Both inputs come from `quantize` and have an integer `label`.

    An anchor's positives are the top `n_positives` other rows with the same label. For each positive, the negatives
    are the top `n_negatives` rows with a different label that score within `band_percent` of its score (inclusive):
    close enough to be hard, but not so close as to be mislabelled. Returns `anchor_id`, `positive_id`, `rank`
    (1-based), `negative_id`, `positive_score` and `negative_score`. The result is exact.

    Ties are broken by the smaller id. If fewer rows qualify than requested, all are returned; a positive with a
    negative score has an empty band. Shorter vectors are zero-padded, and other columns are ignored. `quantize`
    handles nulls and duplicate ids. If either input is empty, the result is empty.
    """
    if (
        min(n_positives, n_negatives, n_focus) < 1
        or not 0 <= band_percent[0] <= band_percent[1] <= 100
    ):
        raise ValueError(
            "the counts must be at least 1, and the band must lie within 0 to 100 percent"
        )
    vectors = vectors.select("vec_id", F.col("label").cast("long"), "vector", "length")
    anchors = anchors.select("vec_id", F.col("label").cast("long"), "vector")
    width = get_max_dimension(vectors)

    unbounded_anchors = anchors.selectExpr(
        "*", f"array({NO_FLOOR}L) AS floors", f"array({OVERFLOW_SENTINEL}L) AS ceilings"
    )
    positives = _search(
        vectors, unbounded_anchors, Probe(n_positives, True, width, n_focus), page_bytes
    )
    positives = checkpoint(
        positives.selectExpr(
            "anchor_id",
            "rank - 1 AS band",
            "vec_id AS positive_id",
            "score AS positive_score",
        )
    )
    bounded_anchors = anchors.join(
        _compute_score_bands(positives, n_positives, *band_percent), "vec_id"
    )
    negatives = _search(
        vectors, bounded_anchors, Probe(n_negatives, False, width, n_focus), page_bytes
    )
    return negatives.join(positives, ["anchor_id", "band"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _compute_score_bands(
    positives: DataFrame, n_bands: int, low_percent: int, high_percent: int
) -> DataFrame:
    """Compute each anchor's score `floors` and `ceilings`. A missing positive gets an empty band."""
    scores = F.map_from_entries(
        F.collect_list(F.struct("band", "positive_score"))
    ).alias("scores")
    bands = f"sequence(0, {n_bands - 1})"
    bound = "CAST(try_element_at(scores, band) AS decimal(19, 0)) * {} / 100"
    per_anchor = positives.groupBy("anchor_id").agg(scores)
    return per_anchor.selectExpr(
        "anchor_id AS vec_id",
        f"transform({bands}, band -> coalesce(bigint(ceil({bound.format(low_percent)})), {OVERFLOW_SENTINEL}L)) AS floors",
        f"transform({bands}, band -> coalesce(bigint(floor({bound.format(high_percent)})), 0L)) AS ceilings",
    )


def _search(
    vectors: DataFrame, anchors: DataFrame, probe: Probe, page_bytes: int
) -> DataFrame:
    """Return `anchor_id`, `band`, `rank`, `vec_id` and `score` for the top-k rows in each score band."""
    spark = vectors.sparkSession
    label_partition = F.pmod(F.xxhash64("label"), SHELVES if probe.same_label else 1)
    norm_class = F.least(
        F.floor(4 * F.log2(F.col("length") + 1)), F.lit(LENGTH_CLASSES - 1)
    )
    keyed_vectors = vectors.withColumn(
        "key", (label_partition + 1) * LENGTH_CLASSES - 1 - norm_class
    )
    key_stats = (
        keyed_vectors.groupBy("key")
        .agg(F.count("*"), F.max("length"))
        .toArrow()
        .sort_by("key")
    )
    keys, counts, max_norms = (column.to_numpy() for column in key_stats)
    paging = Paging.of(spark, keys, counts, probe.width, page_bytes)

    seeds = (
        vectors.orderBy(F.desc("length"), "vec_id")
        .limit(SEED_BYTES // (8 * probe.width + 24) + 1)
        .toArrow()
    )
    plan_scans = partial(
        _plan_page_scans,
        probe=probe,
        shared=spark.sparkContext.broadcast((paging, max_norms, seeds)),
    )
    schema = "vec_id long, label long, vector array<double>, floors array<long>, ceilings array<long>, pages array<int>"
    scan_plan = map_partitions(
        anchors.withColumn("shelf", label_partition), plan_scans, schema
    )
    queries = scan_plan.withColumn("page", F.explode("pages")).drop("pages")

    order = ["key", F.desc("length"), "vec_id"]
    schema = "anchor_id long, band int, vec_id long, score long"
    hits = paging.visit(
        paging.deal(keyed_vectors),
        queries,
        order,
        partial(_build_page_scanner, probe=probe),
        schema,
    )
    return select_top_k_hits(hits, probe.k, "anchor_id", "band")


def _plan_page_scans(
    batches: Iterator[pa.RecordBatch], probe: Probe, shared: Broadcast
) -> Iterator[Columns]:
    """Raise each anchor's floors using the seed vectors, then list the pages whose max norm can still reach them."""
    paging, max_norms, seeds = shared.value
    buckets = probe.buckets(seeds)
    for block in paging.planning_blocks(batches):
        anchors = Rows.of(block, probe.width)
        floors = probe.scan(buckets, anchors, *_get_score_bounds(block)).floors.reshape(
            len(block), -1
        )
        can_reach_floor = (
            np.outer(row_norms(anchors.vectors), max_norms) * (1 + SCORE_TOLERANCE)
            >= floors.min(axis=1)[:, None]
        )
        in_label_partition = (
            block["shelf"].to_numpy()[:, None] == paging.keys // LENGTH_CLASSES
        )
        yield {
            **dict(zip(block.column_names, block.columns)),
            "floors": to_list_array(
                floors.ravel(), floors.shape[1] * np.arange(len(block) + 1)
            ),
            "pages": paging.pages_holding(can_reach_floor & in_label_partition),
        }


def _build_page_scanner(residents: pa.RecordBatch, probe: Probe) -> Scanner:
    buckets = probe.buckets(residents)

    def scan(block: pa.RecordBatch) -> Columns:
        anchors, (floors, ceilings) = Rows.of(block, probe.width), _get_score_bounds(
            block
        )
        search_idx, ids, scores = probe.scan(buckets, anchors, floors, ceilings).found()
        anchor_idx, band = np.divmod(search_idx, floors.shape[1])
        return {
            "anchor_id": anchors.ids[anchor_idx],
            "band": band,
            "vec_id": ids,
            "score": scores,
        }

    return scan


def _get_score_bounds(block: pa.RecordBatch) -> list[np.ndarray]:
    return [
        block[name].flatten().to_numpy().reshape(len(block), -1)
        for name in ("floors", "ceilings")
    ]
