"""Connected components of matching documents within groups, without materializing all pairs.

The unit of work is a *tile*: a small group, or two blocks of a large one. A task skips pairs that are
already connected and emits only a spanning forest. Large groups are processed in up to four steps:

1. Compare each block with the next block and with the group's most central member. This takes linear time
   and connects a near-duplicate cluster of any size.
2. Use an exact bound to prune members that cannot match anything outside their own component, such as
   pages that share only a template. This is also linear.
3. If many candidates remain, apply prefix filtering: index them by their rarest keys, since a matching pair's
   first shared key must fall in a short prefix. Split oversized candidate lists by the second shared key,
   and so on, while that reduces work. This separates forms whose fields have low cardinality.
4. Within each candidate list, compare all block pairs that may contain a match, so no match is missed.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.execution import checkpoint
from hazeline.llm.batches import Columns, map_partitions, rebatch_by_group
from hazeline.llm.components import connected_components
from hazeline.operators.joins import (
    broadcast_if_small,
    materialize_and_count_keys,
    union_all,
)

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
Matcher = Callable[[pa.Array], PairPredicate]
BoundFn = Callable[[DataFrame], DataFrame]
KeysFn = Callable[[DataFrame], DataFrame]

MAX_SPLITS = 4
# A candidate list is oversized if its members would be replicated to more than this many tiles on average.
SMALL_TILE_COUNT = 8

_MEMBER_COLUMNS = ("group", "member_id", "label", "weight")
_CANDIDATE_COLUMNS = ("member_id", "label", "weight", "is_host", "is_guest")


def find_components_within_groups(
    members: DataFrame,
    matcher: Matcher,
    bound_fn: BoundFn,
    keys_fn: KeysFn,
    block_weight: int,
) -> DataFrame:
    """Return `doc_id` and `component_id` for every document that matches another in its group.

    Args:
        members: Rows with `group`, `doc_id`, a `payload` with its `size` and memory footprint (`weight`),
            a `centrality` that is high for likely originals, and an `affinity` shared by likely matches.
            Read multiple times.
        matcher: Takes an array of payloads and returns a predicate over pairs of indices into it.
        bound_fn: Takes members with a `label` and returns each `member_id` with its `reach`, an upper bound
            on the size of any match that has a different label.
        keys_fn: Returns each member's `keys` in a consistent global order, and `n_shared`, the minimum
            number of keys a match must share.
        block_weight: Approximate maximum total `weight` of a block.
    """
    hub = F.max_by("doc_id", F.struct("centrality", "doc_id"))
    sizes = members.groupBy("group").agg(
        F.ceil(F.sum("weight") / block_weight).alias("n_blocks"), hub.alias("hub")
    )
    large_groups, n_large = materialize_and_count_keys(sizes.filter("n_blocks > 2"))
    components = connected_components(
        link_tiles(
            _assign_adjacent_block_tiles(members.join(large_groups, "group", "left")),
            matcher,
        )
    )
    if not n_large:
        return components

    large_group_members = members.join(large_groups, "group", "left_semi").join(
        components, "doc_id", "left"
    )
    id_columns = {
        "label": F.coalesce("component_id", "doc_id"),
        "member_id": F.monotonically_increasing_id(),
    }
    labelled = checkpoint(large_group_members.withColumns(id_columns))
    assignments = list(
        _assign_candidate_tiles(
            _build_candidate_lists(labelled, bound_fn), labelled, keys_fn, block_weight
        )
    )
    if not assignments:
        return components
    tiles = union_all(assignments).join(
        labelled.select("member_id", "label", "centrality", "payload"), "member_id"
    )
    return connected_components(
        components.union(link_tiles(tiles.drop("member_id"), matcher))
    )


def link_tiles(tiles: DataFrame, matcher: Matcher) -> DataFrame:
    """Return (`label`, `root`) edges forming a spanning forest of the matches within each `group` and `tile`."""
    sorted_tiles = tiles.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", F.desc("centrality"), "label"
    )
    return map_partitions(
        sorted_tiles, partial(_link_tiles, matcher=matcher), "label long, root long"
    )


def _assign_adjacent_block_tiles(members: DataFrame) -> DataFrame:
    """Assign blocks `t` and `t + 1` and the group's hub to tile `t`. A group without blocks is a single tile."""
    tiles = """CASE WHEN n_blocks IS NULL THEN array(0L)
                    WHEN doc_id = hub THEN sequence(0L, n_blocks - 2)
                    ELSE sequence(greatest(block - 1, 0), least(block, n_blocks - 2)) END"""
    blocks = members.withColumn("block", F.pmod(F.xxhash64("affinity"), "n_blocks"))
    return blocks.selectExpr(
        "group", f"explode({tiles}) AS tile", "doc_id AS label", "centrality", "payload"
    )


def _build_candidate_lists(labelled: DataFrame, bound_fn: BoundFn) -> DataFrame:
    """Return the remaining candidates. Within each `list_id`, `is_host` rows are compared with `is_guest` rows.

    A member with `reach < size` can only match smaller members. Two such members cannot match each other, so
    they are compared only with the other members that are small enough. Removing them tightens the bound,
    which is then applied a second time. Among the remaining members, pairs within the largest component
    are skipped.
    """
    candidate_sets, remaining = [], labelled
    for _ in range(2):
        bounded = checkpoint(remaining.join(bound_fn(remaining), "member_id"))
        remaining = bounded.filter("reach >= size").drop("reach")
        side_exprs = (
            "reach < size AS is_host",
            "reach >= size AS is_guest",
            "least(reach, size) AS extent",
        )
        candidate_sets.append(bounded.selectExpr(*_MEMBER_COLUMNS, *side_exprs))

    component_weights = remaining.groupBy("group", "label").agg(
        F.sum("weight").alias("weight")
    )
    largest = component_weights.groupBy("group").agg(
        F.max_by("label", F.struct("weight", "label")).alias("largest")
    )
    side_exprs = ("label != largest AS is_host", "true AS is_guest", "0L AS extent")
    candidate_sets.append(
        remaining.join(broadcast_if_small(largest), "group").selectExpr(
            *_MEMBER_COLUMNS, *side_exprs
        )
    )

    candidates = union_all(
        df.withColumn("meeting", F.lit(index))
        for index, df in enumerate(candidate_sets)
    )
    limits = candidates.groupBy("group", "meeting").agg(
        F.expr("max(if(is_host, extent, NULL)) AS widest"),
        F.expr("min(if(is_guest, extent, NULL)) AS smallest"),
    )
    eligible = candidates.join(broadcast_if_small(limits), ["group", "meeting"]).filter(
        "extent BETWEEN smallest AND widest"
    )
    return eligible.selectExpr(
        "xxhash64(group, meeting) AS list_id", *_CANDIDATE_COLUMNS, "0 AS keys_used"
    )


def _assign_candidate_tiles(
    seats: DataFrame, members: DataFrame, keys_fn: KeysFn, block_weight: int
) -> Iterator[DataFrame]:
    """Yield (`group`, `tile`, `member_id`) assignments for the candidate lists left unsplit in each round.

    `seats` has one row per candidate list and member.
    """
    list_sizes, n_lists = materialize_and_count_keys(
        _compute_list_sizes(seats, block_weight)
    )
    prefixes = None
    for n_splits in range(MAX_SPLITS):
        oversized, n_oversized = materialize_and_count_keys(
            list_sizes.filter(f"n_rows > {SMALL_TILE_COUNT} * n_members").select(
                "list_id", "n_rows"
            )
        )
        if not n_oversized:
            break
        candidates = seats.join(oversized, "list_id", "left_semi")
        if prefixes is None:
            prefix = F.expr(
                f"slice(keys, 1, size(keys) - n_shared + {MAX_SPLITS}) AS prefix"
            )
            keys = keys_fn(members.join(candidates, "member_id", "left_semi"))
            prefixes = checkpoint(
                keys.select(
                    "member_id", prefix, F.expr("size(keys) - n_shared AS n_spare")
                )
            )
        sublists = checkpoint(
            _by_next_key(candidates.join(prefixes, "member_id"), n_splits)
        )
        sublist_sizes = checkpoint(
            _compute_list_sizes(sublists, block_weight, "parent_id")
        )

        costs = sublist_sizes.groupBy(F.col("parent_id").alias("list_id")).agg(
            F.sum("n_rows").alias("n_rows_split")
        )
        cheaper_if_split = oversized.join(costs, "list_id", "left").filter(
            "coalesce(n_rows_split, 0) < n_rows"
        )
        exhausted = (
            sublists.filter("is_exhausted")
            .selectExpr("parent_id AS list_id")
            .distinct()
        )
        split_ids = broadcast_if_small(
            cheaper_if_split.join(exhausted, "list_id", "left_anti").select("list_id")
        )
        yield _assign_block_pair_tiles(
            seats.join(split_ids, "list_id", "left_anti"), list_sizes
        )
        seats, (list_sizes, n_lists) = sublists, materialize_and_count_keys(
            sublist_sizes.join(split_ids.toDF("parent_id"), "parent_id", "left_semi")
        )
    if n_lists:
        yield _assign_block_pair_tiles(seats, list_sizes)


def _compute_list_sizes(
    seats: DataFrame, block_weight: int, *extra_columns: str
) -> DataFrame:
    """Return block counts per side and total tile rows (`n_rows`) for each list that may contain a new match."""
    sizes = seats.groupBy("list_id", *extra_columns).agg(
        F.expr(f"ceil(sum(if(is_host, weight, 0)) / {block_weight}) AS host_blocks"),
        F.expr(f"ceil(sum(if(is_guest, weight, 0)) / {block_weight}) AS guest_blocks"),
        F.count_if("is_host").alias("n_hosts"),
        F.count_if("is_guest").alias("n_guests"),
        F.count("*").alias("n_members"),
        F.expr("min(label) != max(label) AS is_mixed"),
    )
    n_rows = "n_hosts * (guest_blocks - 1) + n_guests * (host_blocks - 1) + n_members AS n_rows"
    eligible = sizes.filter("is_mixed AND n_hosts > 0 AND n_guests > 0")
    return eligible.selectExpr(
        "list_id", *extra_columns, "host_blocks", "guest_blocks", "n_members", n_rows
    )


def _by_next_key(seats: DataFrame, n_splits: int) -> DataFrame:
    """Explode each candidate into one sublist per possible next shared key, skipping at most `n_spare` keys in total.

    `is_exhausted` marks members that can match without sharing another key. Their lists cannot be split.
    """
    exploded = seats.selectExpr(
        "*", f"explode(sequence(keys_used, int(n_spare) + {n_splits})) AS place"
    )
    return exploded.selectExpr(
        "list_id AS parent_id",
        "xxhash64(list_id, get(prefix, place)) AS list_id",
        *_CANDIDATE_COLUMNS,
        "place + 1 AS keys_used",
        "place >= size(prefix) AS is_exhausted",
    )


def _assign_block_pair_tiles(seats: DataFrame, list_sizes: DataFrame) -> DataFrame:
    """Assign candidates to tiles, with one tile per (host block, guest block) pair in each list."""
    host_block, guest_block = (
        f"pmod(xxhash64(member_id), {side}_blocks)" for side in ("host", "guest")
    )
    host_tiles = f"transform(sequence(0L, guest_blocks - 1), other -> {host_block} * guest_blocks + other)"
    guest_tiles = f"transform(sequence(0L, host_blocks - 1), other -> other * guest_blocks + {guest_block})"
    tiles = f"explode(array_union(if(is_host, {host_tiles}, array()), if(is_guest, {guest_tiles}, array()))) AS tile"
    return seats.join(list_sizes, "list_id").selectExpr(
        "list_id AS group", tiles, "member_id"
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], matcher: Matcher
) -> Iterator[Columns]:
    for batch, offsets in rebatch_by_group(batches, ["group", "tile"]):
        labels = batch["label"].to_numpy()
        is_match = matcher(batch["payload"])
        starts, sizes = offsets[:-1], np.diff(offsets)

        # Fast path: in most tiles every member matches the first, which one vectorized call checks for all tiles.
        all_match = np.logical_and.reduceat(
            is_match(np.repeat(starts, sizes), np.arange(len(batch))), starts
        )
        roots = np.repeat(np.minimum.reduceat(labels, starts), sizes)
        for tile in np.flatnonzero(~all_match):
            for component in _breadth_first_search(
                np.arange(offsets[tile], offsets[tile + 1]), labels, is_match
            ):
                roots[component] = labels[component].min()
        yield {"label": labels[labels != roots], "root": roots[labels != roots]}


def _breadth_first_search(
    unvisited: np.ndarray, labels: np.ndarray, is_match: PairPredicate
) -> Iterator[list[int]]:
    """Yield the row indices of each connected component, comparing members only against unvisited ones."""
    while len(unvisited):
        same_label = labels[unvisited] == labels[unvisited[0]]
        component = unvisited[same_label].tolist()
        unvisited = unvisited[~same_label]
        cursor = 0
        while cursor < len(component) and len(unvisited):
            hits = is_match(np.full(len(unvisited), component[cursor]), unvisited)
            cursor += 1
            if hits.any():
                is_connected = np.isin(labels[unvisited], labels[unvisited[hits]])
                component += unvisited[is_connected].tolist()
                unvisited = unvisited[~is_connected]
        yield component
