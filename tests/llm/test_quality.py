import math
import random
import re
from collections import Counter

import pytest

from hazeline.llm.quality import fit_language_profiles, evaluate_quality
from hazeline.llm.queries import quality_verdicts, read_corpus_table
from tests.comparing import rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
    words,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_base_metrics(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)}
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 20 or 100 * n_repeated > 30 * len(tokens)
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def jensen_shannon_distance(counts, reference_probs):
    def entropy(distribution):
        return -sum(p * math.log2(p) for p in distribution if p)

    observed_probs = [count / sum(counts) for count in counts]
    return math.sqrt(
        entropy(
            (p + q) / 2 for p, q in zip(observed_probs, reference_probs, strict=True)
        )
        - (entropy(observed_probs) + entropy(reference_probs)) / 2
    )


@pytest.fixture(scope="module")
def corpus():
    return [
        (i, generate_text(i, 200, lang), lang, None, None)
        for i, lang in enumerate(["aa", "bb"] * 20)
    ]


@pytest.fixture(scope="module")
def references(spark, corpus):
    invalid_rows = [
        (None, "no label", None, None, None),
        (90, None, "cc", None, None),
        (91, " ", "dd", None, None),
    ]
    return fit_language_profiles(
        with_clashing_columns(
            spark.createDataFrame(corpus + invalid_rows, DOCUMENT_SCHEMA),
            "word",
            "n",
            "rest",
        )
    )


def test_base_metrics_for_edge_case_texts(spark, references):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "A\n", "a\t"], weights=[9, 1, 1], k=n))
        for n in (7, 8, 9, 30, 200)
    ]
    passage = generate_text(2, 15)
    boundary_texts = [f"{passage} {generate_text(3, n)} {passage}" for n in (69, 70)]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        *boundary_texts,
        "x\nx\n x\n\n \n \nx\r\nx",
        "<a> #1 $% & * |",
        f"{passage} {generate_text(4, 60_000)} {passage}",
    ]
    docs = with_clashing_columns(
        documents(spark, texts), "words", "n_words", "kept", "lines", "common"
    )
    expected = [expected_base_metrics(*row) for row in enumerate(texts)]
    assert rows(
        evaluate_quality(docs.union(docs), references), *BASE_COLUMNS
    ) == sorted(expected * 2)


def test_language_profiles_count_all_words(corpus, references):
    assert list(references) == ["aa", "bb"]
    counts = Counter(word for row in corpus if row[2] == "bb" for word in words(row[1]))
    top_words = sorted(counts, key=lambda word: (-counts[word], word))[:20]
    assert references["bb"].words == top_words
    assert references["bb"].word_shares[:-1] == pytest.approx(
        [counts[word] / counts.total() for word in top_words]
    )


def test_distances_match_hand_computed_values(spark, references):
    text = "ka ka Lo, 12 mi €"
    profile = references["aa"]
    top_word_counts = [words(text).count(word) for word in profile.words]
    row = evaluate_quality(documents(spark, [text]), references).first()
    assert row.class_distance == pytest.approx(
        jensen_shannon_distance([7, 5, 1, 2, 1, 1], profile.class_shares)
    )
    assert row.word_distance == pytest.approx(
        jensen_shannon_distance(
            [*top_word_counts, 6 - sum(top_word_counts)], profile.word_shares
        )
    )


def test_quality_verdicts_and_min_length_thresholds(spark, references):
    clean_text = generate_text(100, 300)
    other_lang_text = generate_text(101, 300, "bb")
    cases = [
        (clean_text, "aa", True),
        (clean_text.upper(), "aa", False),
        (clean_text.replace(" ", " ### "), "aa", False),
        (other_lang_text, "aa", False),
        (generate_text(101, 30, "bb"), "aa", True),
        (other_lang_text, None, True),
        (other_lang_text, "unheard of", True),
        (generate_text(102, 300, "cc"), None, False),
    ]
    docs = spark.createDataFrame(
        [(i, text, lang, None, None) for i, (text, lang, _) in enumerate(cases)],
        DOCUMENT_SCHEMA,
    )
    assert [
        kept for _, kept in rows(evaluate_quality(docs, references), "doc_id", "kept")
    ] == [case[2] for case in cases]


def test_empty_tables(spark, references):
    assert fit_language_profiles(documents(spark, [])) == {}
    assert rows(
        evaluate_quality(documents(spark, [generate_text(1, 99)]), {}),
        "kept",
        "word_distance",
    ) == [(True, None)]
    assert rows(evaluate_quality(documents(spark, []), references)) == []


def test_sample_verdicts_match_labels_without_python_udfs_or_shuffles(
    spark, sample_dir
):
    result = quality_verdicts(spark, sample_dir)
    docs = read_corpus_table(spark, sample_dir, "documents")
    prefitted_result = evaluate_quality(docs, fit_language_profiles(docs))
    assert not re.search(
        "Python|Arrow|Exchange",
        prefitted_result._jdf.queryExecution().executedPlan().toString(),
    )
    assert rows(prefitted_result) == rows(result)
    texts = rows(docs, "doc_id", "text")
    assert rows(result, *BASE_COLUMNS) == [expected_base_metrics(*row) for row in texts]
    labelled_verdicts = rows(
        result.filter("NOT base_failed").join(
            read_corpus_table(spark, sample_dir, "labels"), "doc_id"
        ),
        "kept",
        "quality",
    )
    assert sum(kept == quality for kept, quality in labelled_verdicts) >= 0.9 * len(
        labelled_verdicts
    )
