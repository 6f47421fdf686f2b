import re
from collections import Counter

import pytest

from hazeline.llm.collocations import rank_collocations
from hazeline.llm.frequent_phrases import frequent_phrases
from tests.comparing import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

SCHEMA = "lang string, text string"
PHRASE_SCHEMA = "lang string, phrase string, frequency long"

# Synthetic test data.
TEXTS = [
    *((lang, text) for lang in ("aa", None) for text in EDGE_CASE_TEXTS * 4),
    *(("aa", generate_text(seed, 60).replace("ren ", "ren, ")) for seed in range(60)),
    ("bb", generate_text(1, 30_000, "bb")),
    *[("und", "All rights\tRESERVED by the Élan company. New York")] * 3,
    *[(None, "all  rights reserved by the Élan company\x0bnew york times; 😀 ｚ")] * 4,
    ("", "la " * 12),
    *[("cc", "one. two, three; four: five! six? seven\neight\rnine\x0cten")] * 4,
]


def reference_phrase_counts(texts, min_count, max_words=5):
    counts = Counter()
    for lang, text in texts:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            counts[lang, ""] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, " ".join(words[start : start + size]))
                    for start in range(len(words) - size + 1)
                )
    return {key: count for key, count in counts.items() if count >= min_count}


def reference_ranking(counts, limit, cover_percent):
    scored = []
    for (lang, phrase), freq in counts.items():
        words, total_words = phrase.split(" "), counts[lang, ""]
        other_phrases = (
            (other, count)
            for (other_lang, other), count in counts.items()
            if other_lang == lang and other != phrase
        )
        containing_freqs = (
            count for other, count in other_phrases if f" {phrase} " in f" {other} "
        )
        if (
            len(words) > 1
            and 100 * max(containing_freqs, default=0) < cover_percent * freq
        ):
            split_freqs = [
                [counts[lang, " ".join(part)] for part in (words[:k], words[k:])]
                for k in range(1, len(words))
            ]
            left_freq, right_freq = min(
                split_freqs,
                key=lambda pair: 1000 * freq * total_words // (pair[0] * pair[1]),
            )
            scored.append(
                (
                    lang,
                    phrase,
                    freq,
                    left_freq,
                    right_freq,
                    total_words,
                    1000 * freq * total_words // (left_freq * right_freq),
                )
            )
    rank_by_lang = Counter()
    for lang, *rest in sorted(
        scored, key=lambda row: (row[0], -row[6], -row[2], row[1].encode())
    ):
        rank_by_lang[lang] += 1
        if rank_by_lang[lang] <= limit:
            yield lang, rank_by_lang[lang], *rest


def collect_phrase_counts(phrases_df):
    phrase_rows = rows(phrases_df, "lang", "phrase", "frequency")
    assert len(phrase_rows) == len({row[:2] for row in phrase_rows})
    return {(lang, phrase): frequency for lang, phrase, frequency in phrase_rows}


@pytest.fixture(scope="module")
def docs(spark):
    return with_clashing_columns(
        spark.createDataFrame(TEXTS, SCHEMA),
        "phrase",
        "digest",
        "n",
        "frequency",
        "rank",
    )


@pytest.mark.parametrize(
    "options, passes",
    [
        ({"sample_count": 4, "lowered_count": 4}, range(1, 2)),
        ({"sample_count": 2, "lowered_count": 2}, range(2, 6)),
        ({"filter_bytes": 8}, range(1, 2)),
        ({"sample_count": 4, "lowered_count": 4, "bucket_bytes": 1000}, range(1, 2)),
    ],
    ids=["whole corpus as sample", "poor sample", "overfull filter", "many buckets"],
)
def test_counts_are_exact_regardless_of_sampled_candidates(docs, options, passes):
    phrases_df = frequent_phrases(docs, min_count=4, **options)
    assert collect_phrase_counts(phrases_df) == reference_phrase_counts(TEXTS, 4)
    assert max(rows(phrases_df, "pass_no"))[0] in passes


def test_each_extra_pass_extends_phrases_by_one_word(spark):
    phrases_df = frequent_phrases(
        documents(spark, ["a b c d e f"] * 3 + ["f e"]), 3, max_words=4, sample_count=0
    )
    assert Counter(
        (len(phrase.split()), pass_no)
        for phrase, pass_no in rows(phrases_df, "phrase", "pass_no")
    ) == {
        (0, 1): 1,
        (1, 1): 6,
        (2, 2): 5,
        (3, 3): 4,
        (4, 4): 3,
    }


@pytest.mark.parametrize("limit, cover_percent", [(2000, 100), (7, 50)])
def test_ranks_match_brute_force(spark, limit, cover_percent):
    counts = reference_phrase_counts(TEXTS, 4)
    phrases_df = spark.createDataFrame(
        [(*key, count) for key, count in counts.items()], PHRASE_SCHEMA
    )
    result_df = rank_collocations(
        with_clashing_columns(phrases_df, "a", "n", "cut", "score"),
        limit,
        cover_percent,
    )
    assert rows(result_df) == list(reference_ranking(counts, limit, cover_percent))
    assert {dtype for _, dtype in result_df.dtypes} == {"string", "bigint"}


def test_scores_are_exact_beyond_64_bits_and_ties_break_by_utf8_bytes(spark):
    total_words = 10**15 + 37
    freq = 3 * 10**13 + 1
    word_freq = 7 * 10**13 + 9
    counts = {
        "": total_words,
        "x": word_freq,
        "😀": word_freq,
        "ｚ": word_freq,
        "x 😀": freq,
        "x ｚ": freq,
        "y": freq,
        "z": 2 * total_words,
        "y z": freq,
    }
    counts = {("aa", phrase): count for phrase, count in counts.items()}
    result = rows(
        rank_collocations(
            spark.createDataFrame(
                [(*key, count) for key, count in counts.items()], PHRASE_SCHEMA
            )
        )
    )
    assert result == list(reference_ranking(counts, 2000, 100))
    assert [(row[2], row[-1]) for row in result] == [
        ("x ｚ", 6122),
        ("x 😀", 6122),
        ("y z", 500),
    ]


def test_empty_or_wordless_input_returns_no_rows(spark):
    for texts in ([], [None, "", " . "]):
        assert (
            rows(
                rank_collocations(
                    frequent_phrases(documents(spark, texts), min_count=1)
                )
            )
            == []
        )
