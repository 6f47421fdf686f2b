import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from hazeline.execution import checkpoint
from hazeline.llm import packing
from hazeline.llm.frames import with_start
from hazeline.llm.packing import (
    assemble_sequences,
    cut_pieces,
    pack_documents,
    pack_pieces,
    plan_layouts,
)
from hazeline.llm.queries import packed_pieces, read_corpus_table
from hazeline.llm.tokens import DEFAULT_TOKENIZER, Encoder
from tests.comparing import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u1680\u2003\u3000aZ'éß字한ก。.,😀",
    "  ",
    "the",
    "'s",
    "да",
    "12",
    "<|endoftext|>",
]


def read_tokenizer_definition(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoder(request):
    return Encoder(read_tokenizer_definition(request.param))


def expected_pieces(texts, capacity):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    for doc_id, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, (start, end) in enumerate(
            pairwise([0, *reversed(range(len(ids), 0, -capacity))])
        ):
            yield doc_id, piece, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def reference_packing(lengths, capacity):
    """Bin-pack `lengths` one at a time and return the sorted remaining capacities of the sequences."""
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    free_space = []
    while large_lengths:
        free_space.append(capacity - large_lengths.pop())
        if candidates := [
            length for length in large_lengths if length <= free_space[-1]
        ]:
            large_lengths.remove(candidates[-1])
            free_space[-1] -= candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if all(remaining < length for remaining in free_space):
            free_space.append(capacity)
        free_space[
            free_space.index(
                min(remaining for remaining in free_space if remaining >= length)
            )
        ] -= length
    return sorted(free_space)


def assert_packed(packed, capacity):
    sequence_lengths = defaultdict(int)
    placements = rows(packed, "sequence_id", "offset", "length")
    for sequence_id, offset, length in placements:
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert sorted(
        capacity - used for used in sequence_lengths.values()
    ) == reference_packing([row[2] for row in placements], capacity)


@settings(deadline=None, max_examples=300, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_cached_chunk_encoding_matches_full_text_tokenization(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [list(ids[start:end]) for start, end in pairwise(offsets)] == expected


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=120))
def test_histogram_packing_matches_sequential_packing(lengths):
    layouts = plan_layouts(Counter(lengths), 30)
    assert sorted(
        layout.room for layout in layouts for _ in range(layout.n_sequences)
    ) == reference_packing(lengths, 30)


def test_plan_for_billions_of_pieces_has_few_layouts_and_low_padding():
    rng = random.Random(1)
    histogram = {
        length: rng.randrange(10**10 // (200 + length)) + 1 for length in range(1, 2049)
    }
    layouts = plan_layouts(histogram, 2048)
    assert len(layouts) <= 2 * 2048
    assert sum(layout.n_sequences for layout in layouts) * 2048 < 1.001 * sum(
        length * n for length, n in histogram.items()
    )


def test_sample_data_matches_reference_packing(spark, sample_dir):
    packed = packed_pieces(spark, sample_dir)
    pieces = expected_pieces(
        rows(read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"), 2048
    )
    assert rows(packed, "doc_id", "piece", "start", "length", "ids_crc32") == [
        (*row[:4], zlib.crc32(row[4])) for row in pieces
    ]
    assert_packed(packed, 2048)


def test_packs_edge_case_long_and_duplicate_documents(spark):
    texts = [
        (None, "no id"),
        *enumerate(
            [*EDGE_CASE_TEXTS, generate_text(1, 3000), " a" * 15, " a" * 16, " a" * 31]
        ),
        *[(99, "again")] * 9,
    ]
    docs = with_clashing_columns(
        spark.createDataFrame(texts, "doc_id long, text string"),
        "piece",
        "length",
        "ids",
    )
    packed = pack_pieces(
        with_clashing_columns(
            cut_pieces(docs, capacity=16), "row_id", "offset", "slice", "row"
        ),
        capacity=16,
    )
    assert rows(packed, "doc_id", "piece", "start", "length", "ids") == list(
        expected_pieces(texts, 16)
    )
    assert_packed(packed, 16)

    sequences = dict(rows(assemble_sequences(packed), "sequence_id", "ids"))
    for sequence_id, offset, ids in rows(packed, "sequence_id", "offset", "ids"):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_placements_do_not_depend_on_partitioning(spark):
    pieces = spark.range(500).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + id * id % 13 AS length"
    )
    assert rows(pack_pieces(pieces.repartition(1), 20)) == rows(
        pack_pieces(pieces.repartition(7), 20)
    )
    with pytest.raises(ValueError):
        pack_pieces(pieces, 5)


def test_duplicate_piece_placements_are_stable_across_task_retries(spark, monkeypatch):
    pieces = spark.range(60).selectExpr(
        "id AS copy", "id % 20 AS doc_id", "0 AS piece", "7 AS length"
    )
    first_attempt = rows(pack_pieces(pieces, 20))

    def with_start_on_reversed_input(sizes, *args, **kwargs):
        return with_start(
            checkpoint(sizes.orderBy("row_id", ascending=False)), *args, **kwargs
        )

    monkeypatch.setattr(packing, "with_start", with_start_on_reversed_input)
    assert rows(pack_pieces(pieces, 20)) == first_attempt


def test_copies_are_tokenized_once_and_never_share_a_sequence(spark):
    texts = [
        (i, generate_text(i, 3 + i % 30)) for i in range(200) for _ in range(1 + i % 3)
    ] + [(0, generate_text(0, 3)), (None, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        copy_counts = rows(
            cut_pieces(docs, 128, merge_copies=True).filter("piece = 0"),
            "doc_id",
            "n_copies",
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert copy_counts == [(None, 1), (0, 1), *((i, 1 + i % 3) for i in range(200))]

    actual_pieces = []
    for _, ids, n_tokens, doc_ids, pieces, offsets in rows(
        pack_documents(docs, 128, id_bytes=2, rounds=3)
    ):
        assert (
            len(set(zip(doc_ids, pieces))) == len(pieces)
            and len(ids) == 2 * n_tokens <= 2 * 128
        )
        parts = np.split(np.frombuffer(ids, "<u2").astype("<u4"), offsets[1:])
        actual_pieces += zip(doc_ids, pieces, (part.tobytes() for part in parts))
    assert Counter(actual_pieces) == Counter(
        (doc_id, piece, ids) for doc_id, piece, _, _, ids in expected_pieces(texts, 128)
    )
    with pytest.raises(PythonException, match="don't fit in 1 bytes"):
        cut_pieces(docs, id_bytes=1).collect()


def test_single_round_rarely_colocates_copies_and_shuffles_sequences_by_seed(spark):
    pieces = spark.range(3000).selectExpr(
        "id div 3 AS doc_id", "0 AS piece", "if(id < 1500, 10, 20) AS length"
    )
    first, second = (
        rows(pack_pieces(pieces, 20, seed=seed), "sequence_id", "doc_id", "length")
        for seed in (0, 1)
    )
    assert len(first) - len(set(first)) < 8 and len(set(first) & set(second)) < 30
    lengths = {sequence_id: length for sequence_id, _, length in first}
    assert list(lengths) == list(range(2250))
    assert sum(a != b for a, b in pairwise(lengths.values())) == pytest.approx(
        2250 * 2 * (1 / 3) * (2 / 3), rel=0.1
    )


def test_handles_empty_input(spark):
    assert rows(assemble_sequences(pack_pieces(cut_pieces(documents(spark, []))))) == []
