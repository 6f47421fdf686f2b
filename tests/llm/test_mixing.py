import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import count, product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from hazeline.llm.batches import mix64
from hazeline.llm.frames import SLICES
from hazeline.llm.mixing import (
    capped_targets,
    draw_without_replacement,
    mix_sources,
    shard_counts,
)
from hazeline.llm.permutations import permute
from hazeline.llm.queries import read_corpus_table, source_mix, weigh_sources
from hazeline.llm.words import count_words
from tests.comparing import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
    words,
)

SCHEMA = "doc_id long, source string, text string"


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["big"] * 60 + ["Tiny"] * 2 + [None] * 15 + ["é"] * 10
    input_rows = [
        (i, source, generate_text(i, 5 + i % 40)) for i, source in enumerate(sources)
    ]
    input_rows += [
        (100 + i, "big", text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_text(1, 2000)])
    ]
    return spark.createDataFrame(
        [*input_rows, input_rows[0], (200, "wordless", None), (None, "big", "no id")],
        SCHEMA,
    )


def test_counts_words_at_text_boundaries():
    texts = [text or "" for text in EDGE_CASE_TEXTS * 2]
    assert list(count_words(pa.array(texts))) == [len(words(text)) for text in texts]


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    assert capped_targets([10, 60, 930], [5, 2, 1], Fraction(1000), 3) == [30, 180, 790]
    assert capped_targets([500, 300, 0, 200], [3, 1, 9, 0], Fraction(1000), 3) == [
        750,
        250,
        0,
        0,
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 64, 1000])
def test_each_key_produces_a_permutation(size):
    first, second = (
        permute(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
        for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 10 or (first != second).mean() > 0.9


def test_shard_counts_have_multinomial_variance_and_sum_to_quotas():
    quotas = np.array([30_000, 0, 15_000, 5_007])
    offsets, counts = map(
        np.array,
        zip(*(shard_counts(quotas, shard, 100, seed=1) for shard in range(501))),
    )
    assert list(counts.sum(axis=1)) == [100] * 500 + [7]
    assert (offsets + counts == counts.cumsum(axis=0)).all() and (
        counts.sum(axis=0) == quotas
    ).all()
    assert counts[:500, 0].var() == pytest.approx(100 * 0.6 * 0.4, rel=0.2)


def test_samples_single_shard_of_large_mix_independently():
    offsets, counts = shard_counts(
        np.array([6 * 10**10, 3 * 10**10, 1]), 12_345_678, 1024, seed=0
    )
    assert (offsets.sum(), counts.sum()) == (12_345_678 * 1024, 1024)


def test_draws_follow_hypergeometric_distribution():
    counts = np.array([5, 0, 3, 2])
    rng = np.random.default_rng(1)
    observed = Counter(
        tuple(draw_without_replacement(counts, 4, rng).tolist()) for _ in range(10_000)
    )
    for outcome in (
        outcome for outcome in product(range(5), repeat=4) if sum(outcome) == 4
    ):
        expected = (
            10_000 * math.prod(map(math.comb, counts, outcome)) / math.comb(10, 4)
        )
        assert abs(observed[outcome] - expected) <= 4 * math.sqrt(expected)


def test_first_split_of_100_billion_blocks_has_expected_distribution_across_seeds():
    quotas = np.array([6, 3, 1]) * 10**10
    first_half_counts = np.array(
        [shard_counts(quotas, 10**8 // 2, 1000, seed)[0] for seed in range(400)]
    )
    variances = 10**11 / 4 * np.array([0.6 * 0.4, 0.3 * 0.7, 0.1 * 0.9])
    assert (first_half_counts.sum(axis=1) == 10**11 // 2).all() and len(
        np.unique(first_half_counts, axis=0)
    ) == 400
    assert first_half_counts.var(axis=0) == pytest.approx(variances, rel=0.25)
    assert (
        abs(first_half_counts.mean(axis=0) - quotas / 2) < 4 * np.sqrt(variances / 400)
    ).all()


def reference_blocks(word_doc_ids, source_index, target, block_words):
    """Yield a source's blocks in sampling order, given the document ID of each of its words."""
    blocks = [
        word_doc_ids[start : start + block_words]
        for start in range(0, len(word_doc_ids), block_words)
    ]
    n_full = len(word_doc_ids) // block_words
    for epoch in count():
        key = mix64(mix64(np.full(n_full, source_index, np.uint64)) + np.uint64(epoch))
        for index in [
            *permute(np.arange(n_full), np.full(n_full, n_full), key),
            *range(n_full, len(blocks)),
        ]:
            yield blocks[index][:target]
            if (target := target - len(blocks[index])) <= 0:
                return


def test_shards_and_word_usage_match_reference_implementation(docs):
    def sort_key(doc_id):
        seed = xxhash.xxh64_intdigest(bytes(4), 42)
        return (
            xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little"), seed) % SLICES,
            doc_id,
        )

    input_rows = sorted(
        set(rows(docs.filter("doc_id IS NOT NULL"))), key=lambda row: sort_key(row[0])
    )
    names = [*sorted({source for _, source, _ in input_rows} - {None}), None]
    word_doc_ids = [
        [i for i, source, text in input_rows if source == name for _ in words(text)]
        for name in names
    ]
    sizes = list(map(len, word_doc_ids))
    targets = map(
        round,
        capped_targets(
            sizes, list(weigh_sources(names).values()), Fraction(sum(sizes)), 3
        ),
    )
    blocks = [
        list(reference_blocks(word_doc_ids[i], i, target, 16)) if target else []
        for i, target in enumerate(targets)
    ]
    quotas = np.array(list(map(len, blocks)))
    expected = sorted(
        (shard, block)
        for shard in range(math.ceil(quotas.sum() / 10))
        for source_blocks, offset, n_slots in zip(
            blocks, *shard_counts(quotas, shard, 10, seed=0)
        )
        for block in source_blocks[offset : offset + n_slots]
    )

    mix = mix_sources(docs, weigh_sources, block_words=16, shard_blocks=10)
    slots = defaultdict(list)
    for shard, slot, _, doc_id, _, n_words in rows(mix.spans):
        slots[shard, slot] += [doc_id] * n_words
    assert sorted((shard, block) for (shard, _), block in slots.items()) == expected
    sampled_counts = Counter(doc_id for _, block in expected for doc_id in block)
    assert rows(mix.usage(), "doc_id", "taken") == sorted(
        (doc_id, sampled_counts[doc_id]) for doc_id, _, _ in input_rows
    )


def test_sample_data_meets_source_targets(spark, sample_dir):
    input_rows = rows(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "source", "text"
    )
    usage = source_mix(spark, sample_dir).collect()
    sizes = Counter()
    sampled_counts = Counter()
    assert sorted((row.doc_id, row.size) for row in usage) == [
        (doc_id, len(words(text))) for doc_id, _, text in input_rows
    ]
    for row in usage:
        sizes[row.source] += row.size
        sampled_counts[row.source] += row.taken
    for row in usage:
        assert row.source_size == sizes[row.source] and row.taken <= 3 * row.size
        assert abs(sampled_counts[row.source] - row.target) <= 0.5

    weights = weigh_sources(sorted(sizes))
    targets = {row.source: row.target for row in usage}
    words_per_weight = max(targets[source] / weights[source] for source in sizes)
    assert targets == pytest.approx(
        {
            source: min(3 * sizes[source], words_per_weight * weights[source])
            for source in sizes
        }
    )
    assert sum(targets.values()) == pytest.approx(sizes.total())


def test_slots_are_contiguous_and_no_word_exceeds_epoch_limit(spark, docs):
    mix = mix_sources(
        with_clashing_columns(docs, "size", "start", "block", "name"),
        weigh_sources,
        block_words=16,
        shard_blocks=10,
    )
    doc_stats = {row.doc_id: row for row in mix.documents.collect()}
    assert (
        len(doc_stats) == docs.count() - 2
        and doc_stats[60].target == 3 * doc_stats[60].source_size
    )

    slot_lengths = defaultdict(int)
    word_usage = Counter()
    for shard, slot, offset, doc_id, first_word, n_words in rows(mix.spans):
        assert (
            offset == slot_lengths[shard, slot]
            and first_word + n_words <= doc_stats[doc_id].size
        )
        slot_lengths[shard, slot] += n_words
        word_usage.update(
            (doc_id, word) for word in range(first_word, first_word + n_words)
        )
    assert sorted(slot_lengths) == [
        divmod(slot, 10) for slot in range(len(slot_lengths))
    ]
    assert (
        max(slot_lengths.values()) == 16
        and sum(length < 16 for length in slot_lengths.values()) <= 4 * 3
    )
    assert max(word_usage.values()) == 3
    words_per_source = Counter(
        doc_stats[doc_id].source for doc_id, _ in word_usage.elements()
    )
    assert all(
        abs(words_per_source[row.source] - row.target) <= 0.5
        for row in doc_stats.values()
    )


def test_mix_depends_on_seed_but_not_partitioning(docs):
    def get_sampled_counts(df, seed):
        return rows(
            mix_sources(
                df, {"big": 1, None: 1}, share=0.5, block_words=16, seed=seed
            ).usage(),
            "doc_id",
            "taken",
        )

    assert (
        get_sampled_counts(docs.repartition(1), 0)
        == get_sampled_counts(docs.repartition(5), 0)
        != get_sampled_counts(docs, 1)
    )


def test_whole_documents_are_repeated_without_truncation(docs):
    copy_counts = Counter(
        rows(mix_sources(docs, weigh_sources, block_words=16).whole_documents(docs))
    )
    assert set(copy_counts) < set(rows(docs))
    assert max(copy_counts.values()) == 3 and [
        n for row, n in copy_counts.items() if row[1] == "Tiny"
    ] == [3, 3]


def test_duplicate_ids_resolve_to_same_row_for_stats_and_output(spark):
    input_rows = [
        (1, "web", "a b c d"),
        (1, "wiki", "z"),
        (1, "wiki", None),
        (2, "web", "same"),
        (2, "wiki", "same"),
    ]
    docs = spark.createDataFrame(input_rows, SCHEMA)
    mix = mix_sources(docs, {"web": 1, "wiki": 1}, share=3)
    sampled_rows = rows(mix.whole_documents(docs).distinct())
    assert sampled_rows[0] == input_rows[0]
    doc_stats = rows(mix.documents, "doc_id", "source", "size")
    assert [
        (doc_id, source, len(words(text))) for doc_id, source, text in sampled_rows
    ] == doc_stats


def test_block_text_matches_word_spans(docs):
    input_df = with_clashing_columns(
        docs, "spans", "document", "precedence", "rank", "shard", "parts"
    )
    mix = mix_sources(input_df, weigh_sources, share=3, block_words=16)
    text_by_id = dict(rows(docs, "doc_id", "text"))
    parts = [
        (shard, slot, doc_id, text)
        for shard, slot, doc_ids, texts in rows(mix.blocks(input_df))
        for doc_id, text in zip(doc_ids, texts)
    ]
    assert all(text in text_by_id[doc_id] for *_, doc_id, text in parts)
    assert [(*span_key, words(text)) for *span_key, text in parts] == [
        (
            shard,
            slot,
            doc_id,
            words(text_by_id[doc_id])[first_word : first_word + n_words],
        )
        for shard, slot, _, doc_id, first_word, n_words in rows(mix.spans)
    ]


def test_handles_empty_input_and_null_text(spark):
    empty_mix = mix_sources(documents(spark, []), weigh_sources)
    assert rows(empty_mix.usage()) == rows(empty_mix.blocks(documents(spark, []))) == []
    assert rows(mix_sources(documents(spark, [None]), weigh_sources).usage()) == [
        (0, "web", 0, 0, 0.0, 0)
    ]
