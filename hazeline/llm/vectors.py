"""Vector quantization, exact inner products and top-k selection for batches of queries."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.execution import checkpoint

# Scores that overflow a long are clamped to plus or minus this value, and raise an error only if returned.
OVERFLOW_SENTINEL = np.iinfo(np.int64).max
NO_FLOOR = -OVERFLOW_SENTINEL
NO_HIT = -OVERFLOW_SENTINEL - 1
EXACT_DOUBLE_LIMIT = 2.0**52
MAX_COMPONENT = 1e100
# Bounds are widened by this fraction of their largest term, which far exceeds floating-point rounding error.
SCORE_TOLERANCE = 1e-6
# Above this fraction of candidate pairs in a block, one matrix product is cheaper than gathering the pairs.
DENSITY_THRESHOLD = 1 / 64


def quantize(embeddings: DataFrame, *extra_columns: str, scale: int = 256) -> DataFrame:
    """Return a checkpointed DataFrame of `vec_id`, `extra_columns`, the quantized `vector` and its norm (`length`).

    Each component x of `embedding` becomes floor(scale * x), stored exactly as a double. Magnitudes of
    `MAX_COMPONENT` or more raise an error. Rows are dropped if the id, embedding or an extra column is null, or if
    a component is null or non-finite. Rows are deduplicated by id, keeping the maximum by `extra_columns` and
    then `embedding`. Other columns are ignored.
    """
    quantize_expr = f"""CASE WHEN abs(x) < {EXACT_DOUBLE_LIMIT / scale}D THEN double(floor(double(x) * {scale}))
                     WHEN abs(x) < {MAX_COMPONENT} THEN double(x) * {scale}
                     ELSE raise_error('a component is too large to be scored') END"""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    valid_df = (
        embeddings.select("vec_id", "embedding", *extra_columns)
        .dropna()
        .filter(is_finite)
    )
    max_row = F.max(F.struct(*extra_columns, "embedding")).alias("row")
    deduped_df = (
        valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(max_row)
        .select("vec_id", "row.*")
    )
    vectors = deduped_df.selectExpr(
        "vec_id",
        *extra_columns,
        f"transform(embedding, x -> {quantize_expr}) AS vector",
    )
    return checkpoint(
        vectors.selectExpr(
            "*", "sqrt(aggregate(vector, 0D, (total, x) -> total + x * x)) AS length"
        )
    )


def get_max_dimension(vectors: DataFrame) -> int:
    return vectors.agg(F.max(F.size("vector"))).first()[0] or 1


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded or truncated to `width`.

    Truncated components would only ever be multiplied by zeros.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), sizes.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", matrix, matrix))


def score_candidates(
    queries: np.ndarray,
    vectors: np.ndarray,
    is_candidate: np.ndarray,
    floors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, vector indices and exact scores of candidate pairs.

    Every pair that meets its query's minimum score in `floors` is included. Lower-scoring pairs may be too.
    """
    query_norms = row_norms(queries)
    vector_norms = row_norms(vectors)
    if np.count_nonzero(is_candidate) > DENSITY_THRESHOLD * is_candidate.size:
        products = queries @ vectors.T
        thresholds = np.where(
            floors == NO_FLOOR,
            -np.inf,
            floors - SCORE_TOLERANCE * query_norms * vector_norms.max(),
        )
        row, column = np.nonzero(is_candidate & (products >= thresholds[:, None]))
        products = products[row, column]
    else:
        row, column = np.nonzero(is_candidate)
        products = np.einsum("ij,ij->i", queries[row], vectors[column])

    is_exact = query_norms[row] * vector_norms[column] < EXACT_DOUBLE_LIMIT
    scores = np.where(is_exact, products, 0).astype(np.int64)
    for pair in np.flatnonzero(~is_exact):
        score = sum(
            int(left) * int(right)
            for left, right in zip(queries[row[pair]], vectors[column[pair]])
        )
        scores[pair] = max(-OVERFLOW_SENTINEL, min(score, OVERFLOW_SENTINEL))
    return row, column, scores


class TopKHits:
    """Running top-`k` hits for a batch of queries. `floors` holds each query's minimum score for a new hit."""

    def __init__(self, floors: np.ndarray, k: int):
        self.floors = floors.copy()
        self.ids = np.zeros((len(floors), k), np.int64)
        self.scores = np.full((len(floors), k), NO_HIT)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge hits that meet the minimum score into each query's top k. Ties go to the smaller id."""
        is_eligible = scores >= self.floors[query_indices]
        k = self.ids.shape[1]
        if not is_eligible.any():
            return
        changed = np.unique(query_indices[is_eligible])
        query_indices = np.concatenate([query_indices[is_eligible], changed.repeat(k)])
        ids = np.concatenate([ids[is_eligible], self.ids[changed].ravel()])
        scores = np.concatenate([scores[is_eligible], self.scores[changed].ravel()])
        order = np.lexsort((ids, ~scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], changed)[:, None] + np.arange(k)
        ]
        self.ids[changed], self.scores[changed] = ids[top_k], scores[top_k]
        self.floors[changed] = np.maximum(
            self.floors[changed], self.scores[changed, -1]
        )

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and score of every hit, ordered by query."""
        is_hit = self.scores != NO_HIT
        return np.nonzero(is_hit)[0], self.ids[is_hit], self.scores[is_hit]


def select_top_k_hits(hits: DataFrame, k: int, *query_columns: str) -> DataFrame:
    """Return the top `k` rows (`vec_id`, `score`) per query with their `rank`. Fails if a selected score overflowed."""
    rank = F.row_number().over(
        Window.partitionBy(*query_columns).orderBy(F.desc("score"), "vec_id")
    )
    overflow_error = F.raise_error(
        F.lit("an inner product does not fit in 64 bits; choose a smaller scale")
    )
    checked_score = F.when(
        F.abs("score") < OVERFLOW_SENTINEL, F.col("score")
    ).otherwise(overflow_error)
    return (
        hits.withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .withColumn("score", checked_score)
    )
