"""Format conversations as training windows that fit a token budget.

Window boundaries are chosen from prefix sums of per-turn token counts, so turns are never split. Each window after
the first starts with the conversation's system turn and some recent history. Those turns are context only: each
assistant text is included in the loss mask of exactly one window.

A window's start offset depends on all preceding windows, but a long conversation can still be processed in
parallel with the same result as a sequential pass. Its prefix sums are computed over range partitions and used to
split it into *segments*. Each segment emits transitions that map every candidate start of its first window to the
resulting start of the next segment's. Scanning these transitions, one row per segment, resolves each segment's
actual start offset.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.execution import checkpoint
from hazeline.llm.batches import (
    Columns,
    batch_rows,
    map_partitions,
    map_texts,
    iter_records,
    slice_by_text_bytes,
)
from hazeline.llm.chat_template import (
    SYSTEM,
    WINDOW_START,
    parse_turns,
    render_turn,
    unescape,
)
from hazeline.llm.chat_windows import Budget, ConversationSlice, Turn
from hazeline.llm.tokens import encoder_for, broadcast_tokenizer
from hazeline.operators.joins import split_by_keys
from hazeline.operators.ordering import materialize_range_slices, with_running_total

SEGMENT_TOKENS = 1 << 20
# Used to estimate a conversation's token count before tokenization, from its byte length plus a per-turn overhead.
BYTES_PER_TOKEN, MARKER_TOKENS = 4, 8
WINDOW_SCHEMA = """conv_id long, window_no long, text string, n_tokens long, over_budget boolean,
            n_context_turns int, loss_spans array<struct<start: int, length: int>>"""
DIGEST_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
            formatted_chars long, n_windows long"""


def format_chats(
    turns_df: DataFrame,
    budget: Budget = Budget(),
    segment_tokens: int = SEGMENT_TOKENS,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Convert turn rows (`conv_id`, `turn`, `role`, `text`) into windows with a zero-based `window_no`.

    Each window has `text`, `n_tokens` (counted per turn), `n_context_turns` (leading turns repeated from an
    earlier window) and `loss_spans` (zero-based, in code points). Turns are never truncated: a turn that doesn't
    fit alongside the system turn gets a window flagged `over_budget`. Turn numbers are used only for ordering,
    and `segment_tokens` controls how the work is partitioned without affecting the result.

    A null role or text is treated as empty, null turn numbers sort last, and null ids form one conversation. Rows
    with duplicate turn numbers are all kept, ordered by role and text. Other columns are ignored, and empty
    input produces no windows.
    """
    short_windows_df, long_windows_df = _format_windows(
        turns_df, budget, segment_tokens, tokenizer_path
    )
    return (
        short_windows_df
        if long_windows_df is None
        else short_windows_df.union(long_windows_df)
    )


def round_trip(
    turns_df: DataFrame, budget: Budget = Budget(), segment_tokens: int = SEGMENT_TOKENS
) -> DataFrame:
    """Format conversations and compute digests from their windows. Only segmented conversations are reshuffled."""
    short_windows_df, long_windows_df = _format_windows(
        turns_df, budget, segment_tokens, None
    )
    digests_df = digest_chats(short_windows_df, in_order=True)
    return (
        digests_df
        if long_windows_df is None
        else digests_df.union(digest_chats(long_windows_df))
    )


def digest_chats(windows_df: DataFrame, in_order: bool = False) -> DataFrame:
    """Compute per-conversation digests from window texts and loss masks to verify nothing was lost or duplicated.

    Returns `n_turns` and `turns_sha256` (over role, newline, text, newline of each turn), `loss_chars` and
    `loss_sha256` (over the unescaped text in the loss mask), `formatted_chars` and `n_windows`. Hashing can't be
    split across tasks, so each conversation's windows stream through a single task in batches. Set `in_order` to
    skip the shuffle when each conversation's windows are already contiguous and sorted within one partition.
    """
    text = F.col("text")
    new_turns = F.filter(
        parse_turns(text), lambda _, index: index >= F.col("n_context_turns")
    )
    lines = F.transform(
        new_turns, lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    targets = F.transform(
        "loss_spans",
        lambda span: unescape(F.substring(text, span.start + 1, span.length)),
    )
    if not in_order:
        windows_df = _repartition_and_sort(windows_df, ["conv_id"], "window_no")
    loss_text = F.array_join(targets, "")
    parsed_df = windows_df.select(
        "conv_id",
        lines.alias("lines"),
        loss_text.alias("loss"),
        F.length(text).alias("n_chars"),
    )
    return map_partitions(
        parsed_df, lambda batches: batch_rows(_compute_digests(batches)), DIGEST_SCHEMA
    )


@dataclass(frozen=True)
class _Formatter:
    """Tokenization and windowing steps that run on executors."""

    tokenizer: Broadcast
    budget: Budget
    segment_tokens: int

    def count_tokens(self, texts: pa.Array) -> Columns:
        return {"n_tokens": np.diff(encoder_for(self.tokenizer.value).encode(texts)[1])}

    def whole_conversations(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        overhead = self._overhead()
        batches_with_counts = (
            batch.append_column(
                "n_tokens", pa.array(self.count_tokens(batch["text"])["n_tokens"])
            )
            for batch in slice_by_text_bytes(batches)
        )
        for conv_id, rows in groupby(
            iter_records(batches_with_counts), key=itemgetter(0)
        ):
            _, roles, texts, token_counts = zip(*rows)
            turns = list(
                map(
                    Turn,
                    accumulate(token_counts, initial=0),
                    token_counts,
                    roles,
                    texts,
                )
            )
            system_turn = next((turn for turn in turns if turn.role == SYSTEM), None)
            for window_no, window in enumerate(
                ConversationSlice(turns, system_turn, self.budget, overhead).windows(
                    0, sum(token_counts)
                )
            ):
                yield {"conv_id": conv_id, "window_no": window_no, **window}

    def passages(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, segment, _, conv_slice in self._stretches(batches):
            bounds = segment * self.segment_tokens, (segment + 1) * self.segment_tokens
            yield {
                "conv_id": conv_id,
                "segment": segment,
                "passages": conv_slice.passages(*bounds),
            }

    def segment_windows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for (
            conv_id,
            segment,
            (start_offset, first_window_no),
            conv_slice,
        ) in self._stretches(batches):
            for window_no, window in enumerate(
                conv_slice.windows(start_offset, (segment + 1) * self.segment_tokens),
                first_window_no,
            ):
                yield {"conv_id": conv_id, "window_no": window_no, **window}

    def _stretches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int | None, int, list[int], ConversationSlice]]:
        overhead = self._overhead()
        for (conv_id, segment), rows in groupby(
            iter_records(batches), key=itemgetter(0, 1)
        ):
            _, _, segment_start, *system_turn = next(rows)
            if segment_start is not None:
                turns = [Turn(*row[3:]) for row in rows]
                system_turn = None if system_turn[0] is None else Turn(*system_turn)
                yield conv_id, segment, segment_start, ConversationSlice(
                    turns, system_turn, self.budget, overhead
                )

    def _overhead(self) -> int:
        return int(self.count_tokens(pa.array([WINDOW_START]))["n_tokens"][0])


def _format_windows(
    turns_df: DataFrame, budget: Budget, segment_tokens: int, tokenizer_path: str | None
) -> tuple[DataFrame, DataFrame | None]:
    """Return sorted windows for conversations that fit in one task, and windows for longer ones (or None)."""
    formatter = _Formatter(
        broadcast_tokenizer(turns_df.sparkSession, tokenizer_path),
        budget,
        segment_tokens,
    )
    typed_df = turns_df.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text"
    )
    # Wrap the id in a struct to make the join key null-safe.
    keyed_df = typed_df.withColumn("key", F.struct("conv_id"))
    estimated_tokens = F.sum(
        F.octet_length(F.concat_ws("", "role", "text")) / BYTES_PER_TOKEN
        + MARKER_TOKENS
    )
    long_keys_df = (
        keyed_df.groupBy("key")
        .agg(estimated_tokens.alias("estimate"))
        .filter(F.col("estimate") > segment_tokens)
    )
    short_df, long_df = split_by_keys(keyed_df, long_keys_df.select("key"), ["key"])

    sorted_df = _repartition_and_sort(
        short_df.drop("key"), ["conv_id"], F.asc_nulls_last("turn"), "role", "text"
    )
    rendered_df = sorted_df.select(
        "conv_id", "role", render_turn(F.col("role"), F.col("text")).alias("text")
    )
    windows_df = map_partitions(
        rendered_df,
        lambda batches: batch_rows(formatter.whole_conversations(batches)),
        WINDOW_SCHEMA,
    )
    return windows_df, (
        None
        if long_df is None
        else _format_in_segments(_with_prefix_sums(long_df, formatter), formatter)
    )


def _with_prefix_sums(turns_df: DataFrame, formatter: _Formatter) -> DataFrame:
    """Compute token offsets and checkpoint each row as `conv_id` plus the `Turn` fields.

    A unique row id in the sort key lets even identical rows spread across range partitions.
    """
    sort_key = F.struct(
        F.isnull("turn").alias("is_last"), "turn", "role", "text"
    ).alias("place")
    rendered_text = render_turn(F.col("place.role"), F.col("place.text")).alias("text")
    token_counts_df = map_texts(
        turns_df.select("conv_id", sort_key).select("*", rendered_text),
        formatter.count_tokens,
        "n_tokens long",
    )
    unique_sort_key = F.col("place").withField(
        "row_id", F.monotonically_increasing_id()
    )
    range_slices = materialize_range_slices(
        checkpoint(token_counts_df.withColumn("place", unique_sort_key)),
        ["conv_id", "place"],
    )
    running_totals_df = with_running_total(
        range_slices, ["conv_id"], "place", "n_tokens"
    )
    start_offset = F.expr("running_total - n_tokens AS start")
    return checkpoint(
        running_totals_df.select(
            "conv_id", start_offset, "n_tokens", "place.role", rendered_text
        )
    )


def _format_in_segments(turns_df: DataFrame, formatter: _Formatter) -> DataFrame:
    segments_df = turns_df.selectExpr(
        "conv_id", f"start div {formatter.segment_tokens} AS segment"
    ).distinct()
    unresolved_df = segments_df.withColumn("opening", F.array().cast("array<long>"))
    token_counts_df = _with_segment_context(
        turns_df.withColumn("text", F.lit(None).cast("string")),
        unresolved_df,
        formatter,
    )
    schema = "conv_id long, segment long, passages array<array<long>>"
    transitions_df = map_partitions(
        token_counts_df, lambda batches: batch_rows(formatter.passages(batches)), schema
    )

    schema = "conv_id long, segment long, opening array<long>"
    resolved_df = map_partitions(
        _repartition_and_sort(transitions_df, ["conv_id"], "segment"),
        lambda batches: batch_rows(_resolve_segment_starts(batches)),
        schema,
    )
    segment_turns_df = _with_segment_context(turns_df, resolved_df, formatter)
    return map_partitions(
        segment_turns_df,
        lambda batches: batch_rows(formatter.segment_windows(batches)),
        WINDOW_SCHEMA,
    )


def _with_segment_context(
    turns_df: DataFrame, segments_df: DataFrame, formatter: _Formatter
) -> DataFrame:
    """Return a header row per segment (`opening` and the system turn), followed by all turns its windows may use."""
    budget = formatter.budget
    segment_tokens = formatter.segment_tokens
    segment_ids_sql = f"sequence(greatest(start - {budget.tokens}, 0) div {segment_tokens}, (start + {budget.history_tokens}) div {segment_tokens})"
    first_turn = F.min(F.struct(*Turn._fields)).alias("turn")
    system_turns_df = (
        turns_df.filter(F.col("role") == SYSTEM)
        .groupBy(F.col("conv_id").alias("own_id"))
        .agg(first_turn)
    )
    headers_df = segments_df.join(
        system_turns_df, F.equal_null("conv_id", "own_id"), "left"
    ).select(*segments_df.columns, "turn.*")
    combined_df = headers_df.unionByName(
        turns_df.selectExpr("*", f"explode({segment_ids_sql}) AS segment"),
        allowMissingColumns=True,
    )
    return _repartition_and_sort(
        combined_df, ["conv_id", "segment"], F.isnull("opening"), "start"
    )


def _resolve_segment_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the start offset and window number of each segment's first window, skipping segments with none."""
    for conv_id, rows in groupby(iter_records(batches), key=itemgetter(0)):
        offset = window_no = 0
        for _, segment, transitions in rows:
            if transition := next(
                (transition for transition in transitions if transition[0] == offset),
                None,
            ):
                yield {
                    "conv_id": conv_id,
                    "segment": segment,
                    "opening": [offset, window_no],
                }
                offset, window_no = transition[1], window_no + transition[2]


def _repartition_and_sort(
    df: DataFrame, keys: list[str], *order: Column | str
) -> DataFrame:
    return df.repartition(*keys).sortWithinPartitions(*keys, *order)


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for conv_id, rows in groupby(iter_records(batches), key=itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        totals = np.zeros(4, np.int64)
        for _, lines, loss_text, n_chars in rows:
            turns_hash.update("".join(lines).encode())
            loss_hash.update(loss_text.encode())
            totals += (len(lines), len(loss_text), n_chars, 1)
        counts = dict(
            zip(
                ("n_turns", "loss_chars", "formatted_chars", "n_windows"),
                totals.tolist(),
            )
        )
        yield {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
            **counts,
        }
