import math

import numpy as np
import pytest

from hazeline.llm import hard_negatives
from hazeline.llm.hard_negatives import Bucket, Rows, mine_hard_negatives
from hazeline.llm.paging import Paging
from hazeline.llm.queries import read_corpus_table
from hazeline.llm.vectors import row_norms, quantize
from tests.comparing import rows
from tests.llm.corpus import with_clashing_columns

SCHEMA = "vec_id long, label int, embedding array<double>"


def brute_force(
    embeddings, every, n_positives=5, n_negatives=10, band_percent=(30, 90)
):
    vectors = {
        vec_id: (label, [math.floor(256 * x) for x in embedding])
        for vec_id, label, embedding in embeddings
    }
    (low, high), expected = band_percent, []
    for anchor_id in (vec_id for vec_id in vectors if vec_id % every == 0):
        anchor_label, anchor = vectors[anchor_id]
        scores = {
            vec_id: sum(map(math.prod, zip(anchor, vector)))
            for vec_id, (_, vector) in vectors.items()
        }
        ranked_ids = sorted(
            vectors.keys() - {anchor_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        for positive in [
            vec_id for vec_id in ranked_ids if vectors[vec_id][0] == anchor_label
        ][:n_positives]:
            score = scores[positive]
            negatives = [
                i
                for i in ranked_ids
                if vectors[i][0] != anchor_label
                and low * score <= 100 * scores[i] <= high * score
            ]
            for rank, negative in enumerate(negatives[:n_negatives], 1):
                expected.append(
                    (anchor_id, positive, rank, negative, score, scores[negative])
                )
    return sorted(expected)


def run_mining(spark, embeddings, every, **options):
    input_df = with_clashing_columns(
        spark.createDataFrame(embeddings, SCHEMA), "vector", "length", "row"
    )
    vectors = with_clashing_columns(
        quantize(input_df, "label"), "key", "page", "floors", "score", "band"
    )
    return rows(
        mine_hard_negatives(vectors, vectors.filter(f"vec_id % {every} = 0"), **options)
    )


def test_sample_data_matches_brute_force(spark, sample_dir):
    embeddings = rows(
        read_corpus_table(spark, sample_dir, "embeddings"),
        "vec_id",
        "label",
        "embedding",
    )
    assert run_mining(spark, embeddings, 100) == brute_force(embeddings, 100) != []


@pytest.mark.parametrize(
    "n_labels, page_bytes, seed_bytes", [(3, 2000, 1000), (400, 1 << 20, 1 << 20)]
)
def test_handles_clusters_varying_norms_and_many_ties(
    spark, monkeypatch, n_labels, page_bytes, seed_bytes
):
    monkeypatch.setattr(hard_negatives, "SEED_BYTES", seed_bytes)
    rng = np.random.default_rng(1)
    points = rng.normal(size=(6, 5))[rng.integers(6, size=1500)] + rng.normal(
        0, 0.3, (1500, 5)
    )
    points *= rng.lognormal(0, 1, (1500, 1))
    points[::3], points[[10, 20, 31]] = 2 * points[0], 0
    embeddings = list(
        zip(
            range(-100, 1400),
            (rng.integers(n_labels, size=1500) - 1).tolist(),
            points.tolist(),
        )
    )
    assert run_mining(spark, embeddings, 10, page_bytes=page_bytes) == brute_force(
        embeddings, 10
    )


def test_handles_invalid_rows_band_boundaries_and_large_norms(spark):
    boundary_rows = [(10 + step, 1, [step / 256]) for step in (-1, 0, 29, 30, 90, 91)]
    valid_rows = [
        (0, 0, [1.0]),
        (1, 0, [100 / 256, 7.0]),
        (2, 0, []),
        (3, 0, [-1.0]),
        *boundary_rows,
    ]
    valid_rows += [
        (4, 0, [1e14, 1e30]),
        (5, 2, [3e13]),
        (6, 2, [3e13 - 1 / 256]),
        (7, 2, [1e30]),
        (200, 9, [1.0]),
    ]
    invalid_rows = [
        (300, None, [1.0]),
        (400, 0, None),
        (500, 0, [None]),
        (600, 1, [math.nan]),
        (None, 1, [0.3]),
    ]
    actual = run_mining(spark, valid_rows * 2 + invalid_rows, 200)
    assert actual == brute_force(valid_rows, 200)
    assert [row[1:4] for row in actual] == [
        (1, 1, 100),
        (1, 2, 40),
        (2, 1, 10),
        (4, 1, 5),
    ]


def test_supports_custom_counts_and_score_band(spark):
    rng = np.random.default_rng(2)
    options = {"n_positives": 2, "n_negatives": 3, "band_percent": (0, 100)}
    points = rng.integers(-2, 3, (300, 3)).astype(float)
    embeddings = list(
        zip(range(300), rng.integers(4, size=300).tolist(), points.tolist())
    )
    assert run_mining(spark, embeddings, 7, **options) == brute_force(
        embeddings, 7, **options
    )


def test_handles_empty_vectors_or_anchors(spark):
    assert run_mining(spark, [], 1) == run_mining(spark, [(1, 0, [1.0])], 2) == []


def test_range_pruning_keeps_all_matches_with_few_false_positives():
    rng = np.random.default_rng(3)
    points = rng.normal(size=(600, 6))
    anchors, vectors = np.split(
        np.floor(rng.uniform(240, 256, (600, 1)) * points / row_norms(points)[:, None]),
        [100],
    )
    bucket = Bucket(Rows(np.arange(500), np.zeros(500), vectors))
    scores = anchors @ vectors.T
    top_dims = np.argsort(-np.abs(anchors), axis=1)[:, :4]
    angles = np.arccos(
        np.take_along_axis(anchors, top_dims, axis=1) / row_norms(anchors)[:, None]
    )
    for rank, max_candidate_rate in [(0, 1), (250, 1), (495, 0.2)]:
        min_scores = np.sort(scores, axis=1)[:, rank]
        is_candidate = bucket.candidates(
            top_dims, angles, bucket.cosines_needed(row_norms(anchors), min_scores)
        )
        assert (
            is_candidate[scores >= min_scores[:, None]].all()
            and is_candidate.mean() <= max_candidate_rate
        )


def test_anchors_are_not_routed_to_pages_of_low_norm_vectors(spark, monkeypatch):
    rng = np.random.default_rng(4)
    probe_rates = []
    original_visit = Paging.visit

    def visit_spy(paging, vectors_df, probes_df, *args):
        probe_rates.append(probes_df.count() / (30 * paging.n_pages))
        return original_visit(paging, vectors_df, probes_df, *args)

    monkeypatch.setattr(Paging, "visit", visit_spy)
    monkeypatch.setattr(hard_negatives, "SEED_BYTES", 15_000)
    points = rng.normal(size=(3000, 4)) * rng.lognormal(0, 1.5, (3000, 1))
    embeddings = list(
        zip(range(3000), rng.integers(3, size=3000).tolist(), points.tolist())
    )
    assert run_mining(spark, embeddings, 100, page_bytes=2000) == brute_force(
        embeddings, 100
    )
    assert max(probe_rates) < 0.2
