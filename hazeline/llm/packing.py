"""Pack documents into training sequences using large-item matching and best-fit decreasing.

A sequence holds at most two pieces longer than a third of its capacity, so these are paired by greedy
matching. Smaller pieces are then placed by best fit, longest first. Pieces of equal length are
interchangeable, so both steps run on the length histogram, whose size is bounded by the capacity. The result
is equivalent to packing the whole corpus on one machine. Spark ranks the pieces and looks up each one's slot.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.execution import checkpoint
from hazeline.llm.batches import (
    Columns,
    to_binary_array,
    map_partitions,
    lengths_to_offsets,
    mix64,
    slice_by_text_bytes,
)
from hazeline.llm.frames import with_start
from hazeline.llm.permutations import permute
from hazeline.llm.tokens import encoder_for, broadcast_tokenizer

CAPACITY = 2048
LONG_RUN = 10_000


class Layout(NamedTuple):
    """A packing pattern: its remaining capacity, its (length, piece count) runs, and how many sequences use it."""

    room: int
    runs: tuple[tuple[int, int], ...]
    n_sequences: int


def pack_documents(
    docs: DataFrame,
    capacity: int = CAPACITY,
    id_bytes: int = 4,
    rounds: int = 1,
    seed: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Build training sequences from documents (`doc_id`, `text`) by splitting, packing and assembling them.

    Adjacent duplicates, as produced by dataset mixing, are tokenized and stored once, and are only expanded
    for slot assignment. Empty input returns no sequences.
    """
    pieces = cut_pieces(
        docs,
        capacity,
        tokenizer_path=tokenizer_path,
        id_bytes=id_bytes,
        merge_copies=True,
    )
    return assemble_sequences(pack_pieces(pieces, capacity, "n_copies", rounds, seed))


def cut_pieces(
    docs: DataFrame,
    capacity: int = CAPACITY,
    eos_id: int = 0,
    tokenizer_path: str | None = None,
    id_bytes: int = 4,
    merge_copies: bool = False,
) -> DataFrame:
    """Tokenize each row's full `text`, append `eos_id`, and split only documents that exceed `capacity`.

    Returns `doc_id`, `piece`, `start` (token offset in the document), `length` and `ids` (little-endian unsigned
    integers). Every token id must fit in `id_bytes` bytes. All pieces except a document's first are full. A null or
    empty text yields only the EOS token. Duplicate rows yield duplicate pieces; with `merge_copies`, consecutive
    identical rows yield them once, with an `n_copies` count. `doc_id` may be null, other columns are ignored,
    and empty input returns no pieces.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    id_dtype = np.dtype(f"<u{id_bytes}")

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_by_text_bytes(
            _merge_adjacent_copies(batches) if merge_copies else batches
        ):
            ids, offsets = encoder_for(tokenizer.value).encode(
                batch["text"].fill_null("")
            )
            if ids.max(initial=eos_id) > np.iinfo(id_dtype).max:
                raise ValueError(f"this tokenizer's ids don't fit in {id_bytes} bytes")
            n_full, first_length = np.divmod(np.diff(offsets), capacity)
            row_index = np.repeat(np.arange(len(batch)), n_full + 1)
            piece_index = (
                np.arange(len(row_index)) - lengths_to_offsets(n_full + 1)[row_index]
            )
            end = first_length[row_index] + 1 + piece_index * capacity
            length = np.minimum(end, capacity)
            yield {
                "doc_id": batch["doc_id"].take(row_index),
                "piece": piece_index,
                "start": end - length,
                "length": length,
                "ids": to_binary_array(
                    np.insert(ids, offsets[1:], eos_id).astype(id_dtype),
                    lengths_to_offsets(length),
                ),
                "n_copies": batch["n_copies"].take(row_index),
            }

    schema = "doc_id long, piece int, start long, length long, ids binary" + (
        ", n_copies long" if merge_copies else ""
    )
    return map_partitions(
        docs.selectExpr("doc_id", "text", "1L AS n_copies"), tokenize_and_split, schema
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    copies_col: str | None = None,
    rounds: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Assign each piece (`doc_id`, `piece`, `length`) a `sequence_id` and an `offset`, with no gaps between pieces.

    Sequence ids start at 0 and are permuted using `seed`, so their order is unrelated to their contents.
    Pieces of equal length are assigned slots in order of a hash of their id and copy number, so results are
    deterministic. Each duplicate piece gets its own slot, as does each copy counted by `copies_col`.
    Copies are distributed round-robin over `rounds` separately packed rounds, so up to that many copies are
    guaranteed distinct sequences.

    Other columns are preserved, but existing `sequence_id` and `offset` columns are overwritten.
    Empty input returns no rows.
    """
    indexed_pieces = checkpoint(
        pieces.select(
            F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("row")
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    kind = F.col("copy") % rounds * (capacity + 1) + valid_length
    piece_copies = checkpoint(
        _enumerate_copies(indexed_pieces, copies_col).withColumn("kind", kind)
    )
    histogram = dict(piece_copies.groupBy("kind").count().collect())
    if None in histogram:
        raise ValueError(f"every length must be from 1 to {capacity}")
    plan = pieces.sparkSession.sparkContext.broadcast(
        _build_slot_plan(histogram, capacity)
    )

    ranked = with_start(
        piece_copies, "kind", ["owner", "piece", "copy"], F.lit(1), seed
    )
    assign_slots = partial(_assign_slots, plan=plan, seed=seed)
    schema = "row_id long, sequence_id long, offset long"
    slots = map_partitions(
        ranked.select("row_id", "kind", "length", "start"), assign_slots, schema
    )
    row_with_slot = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        indexed_pieces.join(slots, "row_id")
        .select(row_with_slot.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated `ids`, `n_tokens`, and per-piece `doc_ids`, `pieces` and `offsets`.

    Each partition is sorted by `sequence_id`, which is already a pseudorandom order.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece", "ids")))
    # A sequence's pieces are spread across partitions, so map-side aggregation would not reduce the shuffle.
    partitioned = packed.select(
        "sequence_id", "offset", "doc_id", "piece", "length", "ids"
    ).repartition("sequence_id")
    return (
        partitioned.groupBy("sequence_id")
        .agg(parts.alias("parts"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            "n_tokens",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.piece").alias("pieces"),
            F.col("parts.offset").alias("offsets"),
        )
        .sortWithinPartitions("sequence_id")
    )


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> list[Layout]:
    """Bin-pack a length histogram. Each length adds at most two layouts, regardless of its piece count."""
    large_counts = {
        length: count for length, count in histogram.items() if 3 * length > capacity
    }
    layouts = sorted(_match_large(large_counts, capacity))
    for length in sorted(histogram.keys() - large_counts.keys(), reverse=True):
        _best_fit(layouts, length, histogram[length], capacity)
    return layouts


def _match_large(counts: Mapping[int, int], capacity: int) -> Iterator[Layout]:
    """Greedily pair the longest piece with the longest that still fits, which gives a maximum matching."""
    remaining, lengths = dict(counts), sorted(counts)
    while lengths:
        length = lengths.pop()
        count = remaining[length]
        if 2 * length <= capacity and count > 1:
            yield Layout(capacity - 2 * length, ((length, 2),), count // 2)
            count %= 2
        while count and (n_fitting := bisect_left(lengths, capacity - length + 1)):
            match_length = lengths[n_fitting - 1]
            n_pairs = min(count, remaining[match_length])
            yield Layout(
                capacity - length - match_length,
                ((length, 1), (match_length, 1)),
                n_pairs,
            )
            count -= n_pairs
            remaining[match_length] -= n_pairs
            if not remaining[match_length]:
                del lengths[n_fitting - 1]
        if count:
            yield Layout(capacity - length, ((length, 1),), count)


def _best_fit(layouts: list[Layout], length: int, count: int, capacity: int) -> None:
    """Add `count` pieces to the sorted `layouts` in place. A sequence remains the best fit until no more pieces fit."""
    while count:
        best_index = bisect_left(layouts, (length,))
        free_space, runs, n_available = (
            layouts.pop(best_index)
            if best_index < len(layouts)
            else (capacity, (), count)
        )
        per_sequence = min(free_space // length, count)
        n_filled = min(n_available, count // per_sequence)
        insort(
            layouts,
            Layout(
                free_space - per_sequence * length,
                (*runs, (length, per_sequence)),
                n_filled,
            ),
        )
        if runs and n_available > n_filled:
            insort(layouts, Layout(free_space, runs, n_available - n_filled))
        count -= per_sequence * n_filled


def _merge_adjacent_copies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run-length encode consecutive identical rows, summing their `n_copies`. Runs can span batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        same_id, same_text = (
            pc.equal(rows[name][1:], rows[name][:-1]) for name in ("doc_id", "text")
        )
        run_starts = np.flatnonzero(
            [True, *pc.invert(pc.and_(same_id, same_text)).fill_null(True).to_pylist()]
        )
        n_copies = pa.array(np.add.reduceat(rows["n_copies"].to_numpy(), run_starts))
        merged = (
            rows.drop_columns("n_copies")
            .take(run_starts)
            .append_column(rows.field("n_copies"), n_copies)
        )
        # Emit very long runs in chunks so that no single task has to expand all their copies.
        n_ready = len(merged) - (n_copies[-1].as_py() < LONG_RUN)
        pending = [merged.slice(n_ready)]
        if n_ready:
            yield merged.slice(0, n_ready)
    yield from filter(len, pending)


def _enumerate_copies(indexed_pieces: DataFrame, copies_col: str | None) -> DataFrame:
    """Explode pieces into one narrow row per required slot, with a zero-based `copy` index per `owner` and `piece`."""
    n_copies = F.col("row")[copies_col] if copies_col else F.lit(1)
    # Pieces with a null doc_id cannot be identified as duplicates, so each gets a surrogate key.
    owner = F.coalesce("row.doc_id", F.xxhash64("row_id")).alias("owner")
    copy_counts = indexed_pieces.select(
        "row_id", owner, "row.piece", "row.length", n_copies.alias("n_copies")
    )
    with_offsets = with_start(
        copy_counts.withColumn("name", F.xxhash64("owner", "piece")),
        "name",
        ["row_id"],
        F.col("n_copies"),
    )
    copy_expr = "explode(sequence(start, start + n_copies - 1)) AS copy"
    return with_offsets.filter("n_copies > 0").selectExpr(
        "row_id", "owner", "piece", "length", copy_expr
    )


def _build_slot_plan(histogram: Mapping[int, int], capacity: int) -> np.ndarray:
    """Build the slot lookup table, with one row per run, sorted by kind (a composite key of round and length).

    The columns are kind, pieces per sequence, sequence count, first sequence and offset.
    """
    histograms_by_round = defaultdict(dict)
    for kind, count in sorted(histogram.items()):
        histograms_by_round[kind - kind % (capacity + 1)][kind % (capacity + 1)] = count
    rows, first_sequence = [], 0
    for round_base, length_counts in histograms_by_round.items():
        for layout in plan_layouts(length_counts, capacity):
            offset = 0
            for length, per_sequence in layout.runs:
                rows.append(
                    (
                        round_base + length,
                        per_sequence,
                        layout.n_sequences,
                        first_sequence,
                        offset,
                    )
                )
                offset += per_sequence * length
            first_sequence += layout.n_sequences
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _assign_slots(
    batches: Iterator[pa.RecordBatch], plan: Broadcast, seed: int
) -> Iterator[Columns]:
    kinds, per_sequence, n_sequences, first_sequence, first_offset = plan.value.T
    first_slot = lengths_to_offsets(per_sequence * n_sequences)
    total_sequences = (first_sequence + n_sequences).max(initial=0)
    for batch in batches:
        slots = (
            first_slot[np.searchsorted(kinds, batch["kind"].to_numpy())]
            + batch["start"].to_numpy()
        )
        run_index = np.searchsorted(first_slot, slots, side="right") - 1
        sequence_index, position = np.divmod(
            slots - first_slot[run_index], per_sequence[run_index]
        )
        keys = mix64(np.full(len(batch), seed + 1, np.uint64))
        yield {
            "row_id": batch["row_id"],
            "sequence_id": permute(
                first_sequence[run_index] + sequence_index,
                np.full(len(batch), total_sequences),
                keys,
            ),
            "offset": first_offset[run_index] + position * batch["length"].to_numpy(),
        }
