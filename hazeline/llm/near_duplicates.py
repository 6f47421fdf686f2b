"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Index each representative under every (coordinate, value) of its signature. Two documents
   collide in a posting list with a probability equal to their Jaccard similarity.
3. Apply prefix filtering: a pair with `t` collisions out of `k` shares one of the `k - t + 1` shortest
   posting lists of each side, so only these prefixes are merged. Long lists, caused by boilerplate, are
   skipped: their collisions are counted by probing the other document's signature (Li, Lu and Lu, 2008).
4. Cluster pairs with at least `t` collisions, as well as documents whose prefixes share a posting list
   that is too large for one task. Within each cluster, verify edges against the full shingle sets.
   A Bloom filter keeps the texts of non-candidate documents out of that shuffle.
"""

import math
from collections.abc import Callable
from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.execution import checkpoint
from hazeline.llm.batches import (
    Columns,
    to_byte_buffer,
    to_binary_array,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    run_offsets,
    mix64,
)
from hazeline.llm.bloom import apply_bloom_filter
from hazeline.llm.components import connected_components
from hazeline.llm.frames import (
    join_salted,
    join_summary,
    repeat_documents,
    pre_aggregate_hot_keys,
)
from hazeline.llm.tiles import PairPredicate, find_components_within_groups, link_tiles
from hazeline.llm.words import hash_words, split_words
from hazeline.operators.joins import broadcast_if_small

# Per-document shingle budget: a block holds at most about `block_size` times this many shingles.
SHINGLES_PER_MEMBER = 1024
# Small enough for a batch's shingles to stay in the CPU cache between coordinates.
SIGNATURE_BATCH_BYTES = 512 << 10


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    n_coordinates: int = 96,
    miss_rate: float = 1e-6,
    block_size: int = 512,
) -> DataFrame:
    """Group documents (`doc_id`, `text`) whose word shingles have a Jaccard similarity of at least `threshold`.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest id in the connected
    component) and `kept` (whether `component_id` equals `doc_id`). Shingles are compared by 64-bit hashes.
    The false negative rate is at most `miss_rate` for pairs at the threshold, and far lower for more similar pairs.

    A text shorter than a shingle counts as one shingle. A null or wordless text has no shingles and matches nothing.
    Texts are never truncated. Duplicate rows get identical results. Edges connect ids, so different texts with
    the same id can merge their groups. Rows with a null id are dropped, and other columns are ignored.
    Empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    texts = texts.withColumn("digest", F.xxhash64("doc_id", "text"))
    signature_fn = partial(
        _compute_signatures, shingle_words=shingle_words, n_coordinates=n_coordinates
    )
    schema = "n_shingles long, fingerprint binary, signature array<long>, sketch binary"
    signatures = map_texts(texts, signature_fn, schema, SIGNATURE_BATCH_BYTES)
    signatures = checkpoint(
        signatures.withColumn("row_id", F.monotonically_increasing_id())
    )

    nonempty_doc_id = F.when(F.col("n_shingles") > 0, F.col("doc_id"))
    representative_aggs = (
        F.min(nonempty_doc_id).alias("first_id"),
        F.min_by("row_id", nonempty_doc_id).alias("row_id"),
    )
    representatives = checkpoint(
        signatures.groupBy("fingerprint").agg(
            *representative_aggs, F.count("*").alias("n_copies")
        )
    )
    needed = collision_threshold(threshold, n_coordinates, miss_rate)
    posting_lists = _find_shared_posting_lists(
        signatures.join(representatives, "row_id", "left_semi"),
        most_members=2 * block_size,
    )
    prefixes = checkpoint(
        _build_prefixes(posting_lists.join(signatures, "row_id"), needed, block_size)
    )

    candidate_texts = apply_bloom_filter(
        pre_aggregate_hot_keys(texts, lambda hot_rows: hot_rows.distinct()), prefixes
    )
    candidates = (
        _cluster_candidates(prefixes, needed)
        .join(prefixes, "row_id")
        .join(candidate_texts, ["doc_id", "digest"])
    )
    components = _verify_candidates(
        candidates,
        Fraction(threshold).limit_denominator(10**6),
        shingle_words,
        block_size,
    )

    component_lookup = checkpoint(
        representatives.drop("row_id").join(
            components.toDF("first_id", "component_id"), "first_id", "left"
        )
    )
    component_id = F.coalesce("component_id", "first_id", "doc_id")
    return join_salted(
        signatures, component_lookup, "fingerprint", "n_copies", F.col("row_id")
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, find_duplicates: Callable[[DataFrame], DataFrame] = near_duplicates
) -> DataFrame:
    """Keep the row with the smallest id in each group reported by `find_duplicates`, preserving all columns."""
    return repeat_documents(
        docs, find_duplicates(docs).filter("kept").selectExpr("doc_id", "1 AS n_copies")
    )


def collision_threshold(threshold: float, n_coordinates: int, miss_rate: float) -> int:
    """Return the largest collision count that a pair at `threshold` reaches with probability >= 1 - `miss_rate`."""
    binomial_pmf = (
        math.comb(n_coordinates, hits)
        * threshold**hits
        * (1 - threshold) ** (n_coordinates - hits)
        for hits in range(n_coordinates)
    )
    needed = sum(cdf <= miss_rate for cdf in accumulate(binomial_pmf))
    if not needed:
        raise ValueError(
            f"{n_coordinates} coordinates are too few for a threshold of {threshold}"
        )
    return needed


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words, word_offsets = split_words(texts)
    hashes = hash_words(words)

    # Zero-pad each text so that shingles never cross text boundaries and short texts still form a full shingle.
    padded = np.insert(hashes, np.repeat(word_offsets[1:], shingle_words), 0)
    shingles = np.zeros(len(padded) - shingle_words, np.uint64)
    for position in range(shingle_words):
        shingles = mix64(shingles + padded[position : position + len(shingles)])

    n_words = np.diff(word_offsets)
    starts = word_offsets[:-1] + shingle_words * np.arange(len(texts))
    ends = starts + np.maximum(n_words - shingle_words + 1, n_words > 0)
    offsets = lengths_to_offsets(ends - starts)
    values = np.concatenate(
        [
            np.sort(shingles[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
    )
    is_new = np.ones(len(values) + 1, bool)
    is_new[1:-1] = values[1:] != values[:-1]
    is_new[offsets] = True
    return values[is_new[:-1]], lengths_to_offsets(is_new)[offsets]


def _compute_signatures(
    texts: pa.Array, shingle_words: int, n_coordinates: int
) -> Columns:
    """Compute each shingle set's size, 128-bit fingerprint, MinHash signature and `sketch` (one byte per coordinate)."""
    shingles, offsets = shingle_sets(texts, shingle_words)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    signatures = np.zeros((len(texts), n_coordinates), np.uint64)
    permuted = np.empty_like(shingles)
    for coordinate, multiplier in enumerate(
        mix64(np.arange(1, n_coordinates + 1, dtype=np.uint64)) | 1
    ):
        np.multiply(shingles, multiplier, out=permuted)
        signatures[nonempty_rows, coordinate] = np.minimum.reduceat(
            permuted, offsets[nonempty_rows]
        )
    row_offsets = n_coordinates * np.arange(len(texts) + 1)
    return {
        "n_shingles": np.diff(offsets),
        "fingerprint": [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ],
        "signature": _to_hash_lists(signatures, row_offsets),
        "sketch": to_binary_array(
            (signatures >> 24).astype(np.uint8).ravel(), row_offsets
        ),
    }


def _find_shared_posting_lists(signatures: DataFrame, most_members: int) -> DataFrame:
    """Return the posting `lists` that each row shares, shortest first. Oversized lists get one member as their `hub`."""
    coordinates = signatures.select(
        "row_id", F.posexplode("signature").alias("coordinate", "value")
    )
    postings = coordinates.withColumn("list_id", F.xxhash64("coordinate", "value"))
    hub = F.when(F.count("*") > most_members, F.min("row_id"))
    shared_lists = (
        postings.groupBy("list_id")
        .agg(F.count("*").alias("length"), hub.alias("hub"))
        .filter("length > 1")
    )
    sorted_lists = F.sort_array(F.collect_list(F.struct("length", "list_id", "hub")))
    postings_by_row = join_summary(postings, shared_lists, "list_id").groupBy("row_id")
    return postings_by_row.agg(
        sorted_lists.alias("lists"), F.sum("length").alias("centrality")
    )


def _build_prefixes(df: DataFrame, needed: int, block_size: int) -> DataFrame:
    """Build the prefix of each row that appears in at least `needed` shared posting lists.

    Singleton lists would sort first in a prefix, but yield no pairs and are omitted. `affinity` identifies
    the longest list that fits in a block, which a small cluster of duplicates is most likely to share.
    """
    fits_in_block = f"one -> one.length * greatest(n_shingles, {SHINGLES_PER_MEMBER}) <= {block_size * SHINGLES_PER_MEMBER}"
    return df.filter(F.size("lists") >= needed).selectExpr(
        "row_id",
        "doc_id",
        "digest",
        "sketch",
        "centrality",
        f"slice(lists, 1, size(lists) - {needed} + 1) AS prefix",
        f"coalesce(try_element_at(filter(lists, {fits_in_block}), -1).list_id, doc_id) AS affinity",
    )


def _cluster_candidates(prefixes: DataFrame, needed: int) -> DataFrame:
    """Assign a `group` to each `row_id` that belongs to a candidate pair."""
    postings = prefixes.selectExpr("*", "inline(prefix)").filter("hub IS NULL")
    tiles = postings.selectExpr(
        "list_id AS group",
        "0 AS tile",
        "row_id AS label",
        "centrality",
        "sketch AS payload",
    )
    hub_edges = prefixes.select(
        "row_id", F.explode(F.array_distinct(F.array_compact("prefix.hub")))
    )
    edges = link_tiles(tiles, partial(_make_collision_test, needed=needed)).union(
        hub_edges
    )
    return connected_components(edges).toDF("row_id", "group")


def _verify_candidates(
    candidates: DataFrame, threshold: Fraction, shingle_words: int, block_size: int
) -> DataFrame:
    shingled = map_texts(
        candidates.select("group", "doc_id", "digest", "centrality", "affinity", "text")
        .distinct()
        .drop("digest"),
        lambda texts: {"payload": _to_hash_lists(*shingle_sets(texts, shingle_words))},
        "payload array<long>",
    )
    members = shingled.selectExpr(
        "*",
        "size(payload) AS size",
        f"greatest(size(payload), {SHINGLES_PER_MEMBER}) AS weight",
    )
    make_predicate, bounds_fn, keys_fn = (
        partial(fn, threshold=threshold)
        for fn in (_make_jaccard_test, _jaccard_bounds, _jaccard_keys)
    )
    return find_components_within_groups(
        checkpoint(members),
        make_predicate,
        bounds_fn,
        keys_fn,
        block_size * SHINGLES_PER_MEMBER,
    )


def _jaccard_bounds(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute an upper bound (`reach`) on the set size of any new match for each member.

    Only shingles that occur under multiple labels can contribute to the overlap with a new match.
    """
    shingles = members.select(
        "member_id", "size", "label", F.explode("payload").alias("shingle")
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        F.expr("min(label) != max(label) AS is_shared")
    )
    shared_shingles = join_summary(
        shingles, shingle_flags.filter("is_shared"), "shingle"
    )
    # Derived from shared / (size + other size - shared) >= threshold.
    max_match_size = f"count(*) * {threshold.numerator + threshold.denominator} div {threshold.numerator} - max(size)"
    return shared_shingles.groupBy("member_id").agg(
        F.expr(max_match_size).alias("reach")
    )


def _jaccard_keys(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each member's shingles, rarest first, and the minimum overlap required for any match in its group."""
    shingles = members.select(
        "group", "member_id", F.explode("payload").alias("shingle")
    )
    with_counts = join_summary(shingles, shingles.groupBy("shingle").count(), "shingle")
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
        "shingle"
    ].alias("keys")
    min_sizes = broadcast_if_small(
        members.groupBy("group").agg(F.min("size").alias("smallest"))
    )
    numerator, denominator = threshold.as_integer_ratio()
    min_overlap = f"""greatest((size(keys) * {numerator}L + {denominator - 1}) div {denominator},
                            ((size(keys) + smallest) * {numerator}L + {numerator + denominator - 1}) div {numerator + denominator}) AS n_shared"""
    member_keys = (
        with_counts.groupBy("group", "member_id")
        .agg(rarest_first)
        .join(min_sizes, "group")
    )
    return member_keys.selectExpr("member_id", "keys", min_overlap)


def _to_hash_lists(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return to_list_array(hashes.view(np.int64).ravel(), offsets)


def _make_collision_test(sketches: pa.Array, needed: int) -> PairPredicate:
    """Build a predicate for pairs with at least `needed` equal sketch bytes. Chance collisions only add candidates."""
    matrix = to_byte_buffer(sketches)[0].reshape(len(sketches), -1)
    return lambda left, right: (matrix[left] == matrix[right]).sum(axis=1) >= needed


def _make_jaccard_test(sets: pa.Array, threshold: Fraction) -> PairPredicate:
    encoded = sets.flatten().dictionary_encode()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    encoded_sets = np.split(encoded.indices.to_numpy(), np.cumsum(sizes)[:-1])
    in_left_set = np.zeros(len(encoded.dictionary), bool)

    def are_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        overlap = np.empty(len(left), np.int64)
        for start, end in pairwise(run_offsets(left).tolist()):
            left_set, right_indices = encoded_sets[left[start]], right[start:end]
            in_left_set[left_set] = True
            hits = in_left_set.take(
                np.concatenate(
                    [encoded_sets[index] for index in right_indices.tolist()]
                )
            )
            overlap[start:end] = np.add.reduceat(
                hits, lengths_to_offsets(sizes[right_indices])[:-1], dtype=np.int32
            )
            in_left_set[left_set] = False
        return (
            overlap * threshold.denominator
            >= (sizes[left] + sizes[right] - overlap) * threshold.numerator
        )

    return are_similar
