import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException

from hazeline.llm.paging import Paging
from hazeline.llm.pivot_index import build_index
from hazeline.llm.pivot_search import Page, compute_radius_bounds, search
from hazeline.llm.queries import nearest_vectors, read_corpus_table
from hazeline.llm.vectors import NO_FLOOR, TopKHits, row_norms, quantize
from tests.comparing import rows
from tests.llm.corpus import with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>"


def brute_force(embeddings, every, k):
    vectors = {
        vec_id: [math.floor(256 * x) for x in embedding]
        for vec_id, embedding in embeddings
    }
    expected = []
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % every == 0):
        scores = [
            (-sum(map(math.prod, zip(vectors[query_id], vector))), i)
            for i, vector in vectors.items()
            if i != query_id
        ]
        expected += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return expected


def run_search(spark, embeddings, every, k, **options):
    vectors = quantize(
        with_clashing_columns(
            spark.createDataFrame(embeddings, SCHEMA), "vector", "pivot", "score"
        )
    )
    return rows(
        search(
            build_index(vectors, **options), vectors.filter(f"vec_id % {every} = 0"), k
        )
    )


def test_sample_matches_brute_force(spark, sample_dir):
    embeddings = rows(
        read_corpus_table(spark, sample_dir, "embeddings"), "vec_id", "embedding"
    )
    assert rows(nearest_vectors(spark, sample_dir)) == brute_force(embeddings, 50, 5)


@pytest.mark.parametrize("page_bytes", [300, 4000, 1 << 20])
def test_handles_clusters_varying_norms_and_many_ties(spark, page_bytes):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(6, 4))[rng.integers(6, size=900)] * rng.uniform(
        0.2, 2, (900, 1)
    ) + rng.normal(0, 0.05, (900, 4))
    points[::3] = 3 * points[0]
    points[10] = 0
    embeddings = list(enumerate(points.tolist(), -100))
    assert run_search(
        spark, embeddings, 10, 5, n_pivots=8, page_bytes=page_bytes
    ) == brute_force(embeddings, 10, 5)


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid = [
        (0, [1.0, -2.0]),
        (1, []),
        (2, [-0.001]),
        (3, [0.5, 0.5, 9.0]),
        (4, [4e6, 1.0]),
        (5, [4e6, 1.004]),
    ]
    invalid = [
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (None, [1.0]),
    ]
    assert run_search(spark, valid * 2 + invalid + [(3, [0.25])], 1, 8) == brute_force(
        valid, 1, 8
    )


def test_searches_large_norm_vectors_and_raises_only_if_returned_score_overflows(spark):
    embeddings = [
        (0, [1.0, 0.0, 1.0]),
        (1, [1e7, 0.0]),
        (2, [1e30, 5.0, -1e30]),
        (3, [1e14, 1e30, 0.01]),
        (4, [-1e30]),
    ]
    assert run_search(spark, embeddings, 10, 3) == brute_force(embeddings, 10, 3)
    with pytest.raises(SparkRuntimeException, match="does not fit"):
        run_search(spark, embeddings, 10, 4)


def test_empty_tables(spark):
    assert (
        run_search(spark, [], 1, 5)
        == run_search(spark, [(0, [1.0])], 1, 5)
        == run_search(spark, [(1, [1.0])], 2, 5)
        == []
    )


def test_radius_bounds_never_prune_vectors_meeting_score_threshold():
    rng = np.random.default_rng(2)
    queries = rng.integers(-9, 10, (5000, 2))
    pivots = rng.normal(0, 5, (4, 2))
    for vector in rng.integers(-9, 10, (50, 2)):
        distances = row_norms(pivots - vector)
        lower, upper = compute_radius_bounds(
            queries, queries @ vector, pivots, np.linalg.norm(vector)
        )
        assert ((lower <= distances) & (distances <= upper))[
            :, distances.argmin()
        ].all()


def test_scan_prunes_distant_annuli():
    angles = np.linspace(0, np.pi, 4096)
    ids = np.arange(4096)
    keys = np.zeros(4096, np.int64)
    vectors = np.floor(10_000 * np.column_stack([np.cos(angles), np.sin(angles)]))
    page = Page(ids, vectors, keys, row_norms(vectors - vectors[0]), vectors[:1])
    top_k = TopKHits(np.array([NO_FLOOR]), 3)
    n_products = page.scan(ids[[1100]], vectors[[1100]], keys[[1100]], top_k)
    assert (
        list(top_k.scores[0])
        == sorted(np.delete(vectors @ vectors[1100], 1100), reverse=True)[:3]
    )
    assert n_products <= 4096 // 8


def test_clustered_search_probes_few_pages_and_computes_few_dot_products(
    spark, monkeypatch
):
    rng, n_vectors = np.random.default_rng(3), 20_000
    points = rng.normal(size=(40, 16))[rng.integers(40, size=n_vectors)] + rng.normal(
        0, 0.1, (n_vectors, 16)
    )
    points /= row_norms(points)[:, None]
    vectors = quantize(
        spark.createDataFrame(
            pa.table({"vec_id": range(n_vectors), "embedding": list(points)})
        )
    )
    index = build_index(vectors, page_bytes=1 << 16)
    product_counter = spark.sparkContext.accumulator(0)
    probe_counts, original_visit = [], Paging.visit

    def visit_spy(paging, indexed_df, probes_df, *args):
        probe_counts.append(probes_df.count())
        return original_visit(paging, indexed_df, probes_df, *args)

    monkeypatch.setattr(Paging, "visit", visit_spy)
    hits = rows(
        search(index, vectors.filter("vec_id < 200"), 5, product_counter),
        "query_id",
        "rank",
        "vec_id",
    )
    scores = np.floor(256 * points[:200]) @ np.floor(256 * points).T
    np.fill_diagonal(scores, -np.inf)
    assert [vec_id for *_, vec_id in hits] == list(
        np.argsort(-scores, kind="stable")[:, :5].ravel()
    )
    assert len(index.pivots.of_cells) == pytest.approx(math.sqrt(n_vectors), rel=0.2)
    assert index.paging.n_pages > 40 and sum(probe_counts) < 200 * 6
    assert product_counter.value < 0.05 * 200 * n_vectors
