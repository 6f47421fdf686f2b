import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from hazeline.llm import tiles
from hazeline.llm.components import connected_components
from hazeline.llm.near_duplicates import (
    collision_threshold,
    drop_near_duplicates,
    near_duplicates,
    shingle_sets,
)
from hazeline.llm.queries import near_duplicate_groups, read_corpus_table
from tests.comparing import rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    lowercase_words,
    generate_text,
    with_clashing_columns,
)


def shingles(text):
    words = lowercase_words(text)
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        labels.update(
            {node: low for node, label in labels.items() if label == high != low}
        )
    return labels


def brute_force(texts, threshold):
    doc_shingles = {doc_id: shingles(text) for doc_id, text in texts}
    edges = [
        (a, b)
        for a, b in combinations(doc_shingles, 2)
        if doc_shingles[a]
        and len(doc_shingles[a] & doc_shingles[b])
        >= threshold * len(doc_shingles[a] | doc_shingles[b])
    ]
    return sorted(
        (i, len(doc_shingles[i]), label, i == label)
        for i, label in reference_connected_components(doc_shingles, edges).items()
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for edit in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{edit}"
    return " ".join(words)


def test_sample_data_matches_brute_force(spark, sample_dir):
    texts = rows(read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text")
    assert rows(near_duplicate_groups(spark, sample_dir)) == brute_force(
        texts, Fraction(85, 100)
    )


def test_handles_edge_cases_threshold_boundary_and_long_texts(spark):
    words = [f"w{i}" for i in range(24)]
    boundary_texts = [" ".join(words), " ".join(words[:20]), " ".join(words[5:])]
    long_text = generate_text(1, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE\n",
        "àb\u00a0cd\u2003e \x00 😀",
        *boundary_texts,
        long_text,
        apply_random_edits(long_text, 1, 50),
        long_text[:150_000],
    ]
    docs = with_clashing_columns(
        documents(spark, texts), "group", "component_id", "signature", "kept", "payload"
    )
    assert rows(near_duplicates(docs)) == brute_force(enumerate(texts), Fraction(4, 5))


def test_groups_exceeding_block_size_match_brute_force(spark):
    original = generate_text(2, 200)
    passage = generate_text(3, 80)
    variants = [apply_random_edits(original, seed, 1 + seed % 6) for seed in range(90)]
    chain = [
        " ".join(f"c{i}" for i in range(start, start + 104))
        for start in range(0, 200, 10)
    ]
    texts = [
        *variants,
        *chain,
        *(f"{passage} {generate_text(seed, 12)}" for seed in range(30)),
        *[original] * 40,
    ]
    random.Random(4).shuffle(texts)
    assert rows(near_duplicates(documents(spark, texts), block_size=6)) == brute_force(
        enumerate(texts), Fraction(4, 5)
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(5, 100)
    input_rows = [
        (3, text),
        (3, text),
        (4, text.upper()),
        (None, text),
        (5, None),
        (5, None),
        (6, ""),
    ]
    docs = spark.createDataFrame(
        [(*row, None, None, None) for row in input_rows], DOCUMENT_SCHEMA
    )
    deduplicated = drop_near_duplicates(
        with_clashing_columns(docs, "n_copies", "place", "document")
    )
    assert deduplicated.columns == [
        *docs.columns,
        "n_copies",
        "place",
        "document",
        "odd.name",
    ]
    assert rows(deduplicated, "doc_id", "text", "place") == [
        (3, text, "clash"),
        (5, None, "clash"),
        (6, "", "clash"),
    ]


def test_handles_empty_input(spark):
    assert rows(near_duplicates(documents(spark, []))) == []


def test_shingle_set_sizes_match_reference():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a b c d e a b c d e a",
        "x " * 50,
    ]
    _, offsets = shingle_sets(pa.array(["skipped", *texts]).slice(1), 5)
    assert list(offsets[1:] - offsets[:-1]) == [len(shingles(text)) for text in texts]


def test_lower_false_negative_rate_lowers_collision_threshold():
    assert (
        collision_threshold(0.85, 96, 1e-9)
        < collision_threshold(0.85, 96, 1e-6)
        < 0.85 * 96
    )
    assert collision_threshold(1.0, 96, 1e-6) == 96
    with pytest.raises(ValueError):
        collision_threshold(0.1, 8, 1e-6)


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(6)
    path = rng.sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((500, leaf) for leaf in range(300, 400))]
    edges += [tuple(rng.sample(range(-80, 0), 2)) for _ in range(40)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert rows(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    ) == sorted(expected.items())


@pytest.fixture
def rows_in_tiles(monkeypatch):
    counts, original_link_tiles = [], tiles.link_tiles

    def link_tiles_spy(members, matcher):
        counts.append(members.count())
        return original_link_tiles(members, matcher)

    monkeypatch.setattr(tiles, "link_tiles", link_tiles_spy)
    return counts


def test_hot_id_with_many_distinct_texts_scales_linearly(spark, rows_in_tiles):
    originals = [generate_text(seed, 100) for seed in range(40)]
    input_rows = [(0, text) for text in originals * 10] + [
        (i, f"{text} more") for i, text in enumerate(originals, 1)
    ]
    result_df = near_duplicates(
        spark.createDataFrame(
            [*input_rows, (41, generate_text(41, 100))], "doc_id long, text string"
        )
    )
    assert rows(result_df, "doc_id", "component_id") == [
        *((i, 0) for i, _ in input_rows),
        (41, 41),
    ]
    assert sum(rows_in_tiles) <= 4 * len(originals)


def generate_form_pages(n_pages):
    """Generate pages from one template with 40 binary fields. Every tenth copies the previous page with 1-4 fields flipped."""
    rng = random.Random(7)
    template = [f"t{i}" for i in range(100)]
    pages = []
    for page in range(n_pages):
        changed = rng.sample(range(40), rng.randint(1, 4))
        fields = (
            [value ^ (i in changed) for i, value in enumerate(pages[-1])]
            if page % 10 == 9
            else None
        )
        pages.append(fields or rng.choices([0, 1], k=40))
    return [
        " ".join(template + [f"f{i}v{value}" for i, value in enumerate(fields)])
        for fields in pages
    ]


def test_form_pages_scale_linearly_and_match_brute_force(spark, rows_in_tiles):
    totals = []
    for texts in (generate_form_pages(400), generate_form_pages(800)):
        actual = rows(near_duplicates(documents(spark, texts), 0.85, block_size=32))
        assert actual == brute_force(enumerate(texts), Fraction(85, 100))
        assert 0.02 < sum(not is_kept for *_, is_kept in actual) / len(texts) < 0.1
        totals.append(sum(rows_in_tiles) - sum(totals))
    assert totals[1] < 2.3 * totals[0]


def test_recursively_split_posting_lists_match_brute_force(spark, monkeypatch):
    depths = []
    original_by_next_key = tiles._by_next_key
    monkeypatch.setattr(
        tiles,
        "_by_next_key",
        lambda postings, depth: depths.append(depth)
        or original_by_next_key(postings, depth),
    )
    texts = generate_form_pages(300)
    actual = rows(near_duplicates(documents(spark, texts), 0.85, block_size=1))
    assert (
        actual == brute_force(enumerate(texts), Fraction(85, 100)) and max(depths) >= 1
    )


def test_large_duplicate_cluster_and_templated_pages_scale_linearly(
    spark, rows_in_tiles
):
    original, template = (
        " ".join(f"{prefix}{i}" for i in range(170)) for prefix in "ot"
    )
    variants = [
        original,
        *(
            apply_random_edits(original, seed, 1 if seed % 3 else 4)
            for seed in range(1500)
        ),
    ]
    pages = [
        f"{template} " + " ".join(f"page{seed}x{i}" for i in range(25))
        for seed in range(1500)
    ]
    texts = [*variants, *pages, *(page + " revised" for page in pages[:300])]
    labels = dict(
        rows(
            near_duplicates(documents(spark, texts), 0.85, block_size=20),
            "doc_id",
            "component_id",
        )
    )
    assert all(labels[1 + seed] == 0 for seed in range(1500) if seed % 3)
    assert [labels[i] for i in range(1501, len(texts))] == [
        *range(1501, 3001),
        *range(1501, 1801),
    ]
    assert sum(rows_in_tiles) < 3 * len(texts)
