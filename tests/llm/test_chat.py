import hashlib
import os
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hazeline.llm.chat import digest_chats, format_chats, round_trip
from hazeline.llm.chat_template import ROLE_MARKERS, MARKERS, escape, unescape
from hazeline.llm.chat_windows import Budget, choose_span
from hazeline.llm.queries import read_corpus_table
from hazeline.llm.tokens import DEFAULT_TOKENIZER
from tests.comparing import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_clashing_columns

# All chat turns in this file are synthetic test data.
SCHEMA = "conv_id long, turn long, role string, text string"
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def generate_injection_texts(n_texts):
    rng = random.Random(1)
    fragments = [
        *MARKERS,
        *(marker[1:] for marker in MARKERS),
        "[",
        "<",
        "\\",
        "\\\\",
        "$1",
        "\n",
        "😀",
    ]
    return [
        "".join(
            rng.choices(
                fragments,
                weights=[1] * (len(fragments) - 7) + [5] * 7,
                k=rng.randrange(9),
            )
        )
        for _ in range(n_texts)
    ]


def expected_digests(turns):
    """Yield the expected digest row for each conversation. The turns must already be sorted."""
    for conv_id, conv_turns in groupby(turns, key=lambda turn: turn[0]):
        messages = [(role or "", text or "") for _, _, role, text in conv_turns]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        yield conv_id, len(messages), hashlib.sha256(
            transcript.encode()
        ).hexdigest(), len(loss_text), hashlib.sha256(loss_text.encode()).hexdigest()


def reference_windows(messages, budget):
    """Split a whole conversation sequentially, yielding each window's text, token count, context turn count and targets."""
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
    )
    texts = [text.join(ROLE_MARKERS[role]) for role, text in messages]
    *token_counts, overhead = (
        len(tokenizer.encode(text, add_special_tokens=False))
        for text in [*texts, "<s>"]
    )

    def count_tokens(*turns):
        return sum(token_counts[turn] for turn in turns)

    start = 0
    while start < len(messages):
        system_turns = [turn for turn in range(start) if messages[turn][0] == "system"][
            :1
        ]
        available_tokens, history, new_turns = (
            budget.tokens - overhead - count_tokens(*system_turns),
            [],
            [start],
        )
        for turn in reversed(range(max(start - budget.history_turns, 0), start)):
            if count_tokens(turn, *history) > min(
                budget.history_tokens, available_tokens - token_counts[start]
            ):
                break
            history.insert(0, turn)
        while (
            new_turns[-1] + 1 < len(messages)
            and count_tokens(*history, *new_turns, new_turns[-1] + 1)
            <= available_tokens
        ):
            new_turns.append(new_turns[-1] + 1)
        if new_turns[-1] + 1 < len(messages) and (
            assistant_turns := [
                turn for turn in new_turns if messages[turn][0] == "assistant"
            ]
        ):
            new_turns = list(range(start, assistant_turns[-1] + 1))
        window_turns = list(dict.fromkeys(system_turns + history + new_turns))
        targets = [
            messages[turn][1] for turn in new_turns if messages[turn][0] == "assistant"
        ]
        yield "<s>" + "".join(
            texts[turn] for turn in window_turns
        ), overhead + count_tokens(*window_turns), len(window_turns) - len(
            new_turns
        ), targets
        start = new_turns[-1] + 1


@pytest.mark.parametrize("segment_tokens", [37, 900, 1 << 20])
def test_windows_match_reference_for_any_turn_numbering(spark, segment_tokens):
    rng, budget = random.Random(3), Budget(150, 3, 70)
    roles = rng.choices(["user", "assistant", "system"], weights=[10, 10, 1], k=300)
    messages = [
        (role, generate_text(rng.random(), rng.choice([0, 1, 2, 3, 5, 8, 20, 90])))
        for role in roles
    ]
    conversations = {
        None: (messages, range(300)),
        1: (messages, range(-7, 1_500_000, 5000)),
        2: (messages, range(4094, 5000)),
        3: (sorted(messages), [5] * 300),
        4: (sorted(messages), [None] * 300),
        5: ([("assistant", "again")] * 300, [2**63 - 1] * 150 + [None] * 150),
    }
    turns = [
        (conv_id, turn_no, *turn)
        for conv_id, (conv_messages, turn_numbers) in conversations.items()
        for turn, turn_no in zip(conv_messages, turn_numbers)
    ]
    windows_df = format_chats(
        spark.createDataFrame(rng.sample(turns, len(turns)), SCHEMA),
        budget,
        segment_tokens,
    )
    assert [
        (
            conv_id,
            window_no,
            text,
            n_tokens,
            n_context,
            [text[start : start + length] for start, length in spans],
        )
        for conv_id, window_no, text, n_tokens, _, n_context, spans in rows(windows_df)
    ] == [
        (conv_id, window_no, *window)
        for conv_id, (conv_messages, _) in conversations.items()
        for window_no, window in enumerate(reference_windows(conv_messages, budget))
    ]


def test_escape_neutralizes_all_markers_and_is_reversible(spark):
    texts_df = spark.createDataFrame(
        [(text,) for text in [*generate_injection_texts(2000), "if a[0] < b: <b>\\n"]],
        "text string",
    )
    result = rows(
        texts_df.withColumn("escaped", escape(F.col("text"))).withColumn(
            "restored", unescape(F.col("escaped"))
        )
    )
    for text, escaped, restored in result:
        assert restored == text and not any(marker in escaped for marker in MARKERS)
        assert escaped == text or any(marker[1:] in text for marker in MARKERS)


def test_sample_conversations_round_trip(spark, sample_dir):
    turns_df = read_corpus_table(spark, sample_dir, "conversations")
    assert rows(round_trip(turns_df), *DIGEST_COLUMNS) == list(
        expected_digests(rows(turns_df, "conv_id", "turn", "role", "text"))
    )


def test_edge_case_conversations_round_trip(spark):
    roles = ["system", "user", "assistant", None, "", "to[TEXT]ol", "assistant"]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_injection_texts(200),
        generate_text(1, 20_000),
        *EDGE_CASE_TEXTS,
    ]
    turns = [
        (None, 0, "system", "no id"),
        (None, 50, "assistant", "later"),
        *((1, i - 3, roles[i % len(roles)], text) for i, text in enumerate(texts)),
        (2, 0, "assistant", "b"),
        (2, 0, "user", "a"),
        *[(2, 1, "assistant", "again")] * 40,
        (2, None, "user", "last"),
    ]
    shuffled_df = spark.createDataFrame(
        random.Random(2).sample(turns, len(turns)), SCHEMA
    )
    windows_df = format_chats(
        with_clashing_columns(shuffled_df, "segment", "key", "place", "n_tokens"),
        Budget(60, 2, 20),
        segment_tokens=16,
    )
    assert rows(digest_chats(windows_df), *DIGEST_COLUMNS) == list(
        expected_digests(turns)
    )
    assert rows(
        round_trip(shuffled_df, segment_tokens=1 << 20), *DIGEST_COLUMNS
    ) == list(expected_digests(turns))
    assert rows(round_trip(shuffled_df, segment_tokens=1000), *DIGEST_COLUMNS) == list(
        expected_digests(turns)
    )


@pytest.mark.parametrize("segment_tokens", [200, 4096])
def test_windows_fit_budget_keep_system_turn_and_mask_history(spark, segment_tokens):
    turns = [
        (7, 0, "system", "Be brief."),
        *(
            (
                7,
                i,
                "user" if i % 2 else "assistant",
                f"turn {i} " + generate_text(i, i % 5),
            )
            for i in range(1, 61)
        ),
    ]
    windows = format_chats(
        spark.createDataFrame(turns, SCHEMA), Budget(120, 2, 60), segment_tokens
    )
    windows = windows.orderBy("window_no").collect()
    assert all(
        row.text.startswith("<s>[SYS]Be brief.[/SYS]") and row.text.count("[SYS]") == 1
        for row in windows
    )
    assert all(row.n_tokens <= 120 and not row.over_budget for row in windows)
    assert max(row.n_context_turns for row in windows) == 3
    targets = [
        row.text[span.start : span.start + span.length]
        for row in windows
        for span in row.loss_spans
    ]
    assert targets == [text for _, _, role, text in turns if role == "assistant"]
    assert sum(row.text.count("[REPLY]") for row in windows) > len(targets)


def test_choose_span_returns_expected_bounds():
    prefix_sums = [0, 10, 20, 30, 40, 50, 150, 160]
    is_target = [False, True] * 3 + [False]
    budget = Budget(0, 2, 15)
    assert choose_span(prefix_sums, is_target, 0, 35, budget) == (0, 2)
    assert choose_span(prefix_sums, is_target, 2, 35, budget) == (1, 4)
    assert choose_span(prefix_sums, is_target, 5, 35, budget) == (5, 6)
    assert choose_span(prefix_sums, is_target, 6, 35, budget) == (6, 7)


def test_over_budget_turn_is_flagged_not_truncated(spark):
    text = generate_text(1, 500)
    (window,) = format_chats(
        spark.createDataFrame([(1, 0, "assistant", text)], SCHEMA), Budget(tokens=50)
    ).collect()
    assert window.over_budget and window.text == f"<s>[REPLY]{text}</s>"


def test_empty_input_returns_no_rows(spark):
    assert rows(round_trip(spark.createDataFrame([], SCHEMA))) == []
