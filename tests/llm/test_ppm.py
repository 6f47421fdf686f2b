import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from hazeline.errors import DataError
from hazeline.llm import ppm
from hazeline.llm.language_id import (
    fit_languages,
    identify_languages,
    filter_by_language_confidence,
)
from hazeline.llm.lm_scoring import fit_language_model, score_documents
from hazeline.llm.queries import (
    language_model_scores,
    predicted_languages,
    read_corpus_table,
)
from tests.comparing import rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    lowercase_words,
    generate_text,
    with_clashing_columns,
)


class ReferencePpm:
    """Unvectorized reference implementation of byte-level PPM (method C with exclusion)."""

    def __init__(self, texts, order):
        self.order = order
        self.seen = defaultdict(Counter)
        for text in texts:
            for context, byte in self.positions(text):
                for start in range(order + 1):
                    self.seen[context[start:]][byte] += 1

    def positions(self, text):
        data = b"\xff" * self.order + (text or "").encode() + b"\xff"
        return [
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        ]

    def probability(self, context, byte):
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            counts = {
                symbol: n
                for symbol, n in self.seen[context[start:]].items()
                if symbol not in excluded
            }
            denominator = sum(counts.values()) + len(counts)
            if byte in counts:
                return escape_prob * counts[byte] / denominator
            escape_prob *= len(counts) / denominator if counts else 1
            excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    def bits(self, text):
        return -sum(
            math.log2(self.probability(*position)) for position in self.positions(text)
        )


def expected_scores(train_texts, texts, order=4):
    counts = Counter(
        token for text in train_texts for token in [*lowercase_words(text), None]
    )
    model = ReferencePpm(train_texts, order)
    denominator = counts.total() + len(counts) + 1
    for text in texts:
        tokens = [*lowercase_words(text), None]
        base_score = sum(
            math.log10((counts[token] + 1) / denominator) for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        yield pytest.approx(
            (
                len(tokens),
                n_known,
                counts.total(),
                base_score,
                -model.bits(text) * math.log10(2),
            ),
            rel=1e-9,
        )


def scores(df):
    return [
        row[1:]
        for row in rows(
            df, "doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"
        )
    ]


@pytest.mark.parametrize("order", [0, 1, 3, ppm.MAX_ORDER])
def test_code_lengths_match_reference_and_probabilities_sum_to_one(order):
    train_texts = ["abracadabra", "", generate_text(1, 200)]
    texts = ["abrakadabra", "", "é😀", generate_text(2, 30)]
    trie = ppm.build_trie(
        *np.unique(
            next(ppm.split_grams(pa.array(train_texts), order))[0], return_counts=True
        ),
        order,
    )
    ((ngrams, offsets),) = ppm.split_grams(pa.array(texts), order)
    bits = np.add.reduceat(ppm.code_lengths(trie, ngrams.to_numpy()), offsets[:-1])
    assert list(bits) == pytest.approx(
        [ReferencePpm(train_texts, order).bits(text) for text in texts]
    )
    for ngram in ngrams.to_numpy()[:30]:
        assert np.exp2(
            -ppm.code_lengths(trie, (ngram >> 8 << 8) + np.arange(256))
        ).sum() == pytest.approx(1)


@pytest.mark.parametrize("portion", [1, 2, 7])
def test_chunking_preserves_all_ngrams(monkeypatch, portion):
    monkeypatch.setattr(ppm, "GRAMS_AT_ONCE", portion)
    texts = ["", "abracadabra", "é", "", generate_text(1, 9)]
    chunks = list(ppm.split_grams(pa.array(texts), 3))
    for i, text in enumerate(texts):
        text_ngrams = [
            ngram
            for ngrams, offsets in chunks
            for ngram in ngrams[offsets[i] : offsets[i + 1]].to_pylist()
        ]
        assert text_ngrams == [
            int.from_bytes(context) << 8 | byte
            for context, byte in ReferencePpm([], 3).positions(text)
        ]


def test_sample_scores_match_reference(spark, sample_dir):
    docs = rows(read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text")
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in docs]
    train_texts = [
        text for (_, text), is_held_out in zip(docs, held_out) if not is_held_out
    ]
    result = language_model_scores(spark, sample_dir)
    assert [row[1] for row in rows(result, "doc_id", "held_out")] == held_out
    assert scores(result) == list(
        expected_scores(train_texts, [text for _, text in docs])
    )


@pytest.mark.parametrize("broadcast_keys", [0, 40])
def test_scores_are_independent_of_broadcast_limit(spark, broadcast_keys):
    train_texts = [
        *EDGE_CASE_TEXTS[:5],
        generate_text(1, 300),
        generate_text(1, 300),
        generate_text(2, 100, "bb"),
        "x" * 100 + " " + "x" * 100,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 50).upper(),
        generate_text(3, 20_000),
        generate_text(4, 30, "cc"),
        "x" * 100,
    ]
    model = fit_language_model(
        with_clashing_columns(documents(spark, train_texts), "label", "key", "n")
    )
    docs = with_clashing_columns(
        documents(spark, texts), "row_id", "score", "key", "weight"
    )
    assert scores(score_documents(docs, model, broadcast_keys)) == list(
        expected_scores(train_texts, texts)
    )


def test_scores_frequent_words_too_long_to_broadcast_or_out_of_vocabulary(spark):
    known_word, oov_word = "k" * 40, "u" * 40
    train_texts = [f"{known_word} {generate_text(seed, 2)}" for seed in range(100)]
    texts = [f"{known_word} {oov_word} {generate_text(seed, 1)}" for seed in range(400)]
    scored = score_documents(
        documents(spark, texts), fit_language_model(documents(spark, train_texts))
    )
    assert scores(scored) == list(expected_scores(train_texts, texts))


def test_scoring_handles_empty_tables_and_duplicate_or_null_ids(spark):
    model = fit_language_model(documents(spark, []))
    docs = spark.createDataFrame(
        [(None, "a b"), (1, "c"), (1, "c")], "doc_id long, text string"
    )
    assert scores(score_documents(docs, model)) == list(
        expected_scores([], ["a b", "c", "c"])
    )
    assert rows(score_documents(documents(spark, []), model)) == []


@pytest.fixture(scope="module")
def labelled():
    return [
        (i, generate_text(i, 80, lang), lang, None, None)
        for i, lang in enumerate([*SYLLABLES] * 10)
    ]


@pytest.fixture(scope="module")
def languages(spark, labelled):
    invalid_rows = [
        (100, None, "dd", None, None),
        (101, "", "ee", None, None),
        (None, "text", None, None, None),
    ]
    return fit_languages(
        with_clashing_columns(
            spark.createDataFrame(labelled + invalid_rows, DOCUMENT_SCHEMA),
            "label",
            "stratum",
        )
    )


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    predictions = predicted_languages(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id"
    )
    pairs = rows(predictions.filter("held_out"), "lang", "lang_pred")
    assert len(pairs) > 30 and sum(
        lang == predicted for lang, predicted in pairs
    ) >= 0.97 * len(pairs)


def test_predicts_language_with_shortest_code_length(spark, labelled, languages):
    texts = [
        *EDGE_CASE_TEXTS,
        "12 + 3",
        "r",
        *(generate_text(50, 3, lang) for lang in SYLLABLES),
        generate_text(51, 20, "bb") + generate_text(52, 9000),
    ]
    models = {
        lang: ReferencePpm([row[1] for row in labelled if row[2] == lang], 3)
        for lang in SYLLABLES
    }
    result = identify_languages(
        with_clashing_columns(documents(spark, texts), "score", "lang_pred"), languages
    )
    for doc_id, predicted, score in rows(result, "doc_id", "lang_pred", "score"):
        bits = {lang: model.bits(texts[doc_id]) for lang, model in models.items()}
        best_lang = min(bits, key=bits.get)
        expected = (
            best_lang,
            pytest.approx(
                1
                / sum(2 ** (bits[best_lang] - lang_bits) for lang_bits in bits.values())
            ),
        )
        assert (predicted, score) == (
            expected if any(map(str.isalpha, texts[doc_id] or "")) else ("und", 0)
        )


def test_filters_out_unknown_languages_and_texts_without_letters(spark, languages):
    known_text = generate_text(60, 40, "bb")
    docs = documents(
        spark,
        [known_text, None, "1 2 3", "这是一个句子", "qwx zzyq pfw jjq"],
        lang=None,
    )
    filtered = filter_by_language_confidence(
        with_clashing_columns(docs.union(docs), "score", "document"), languages
    )
    assert (
        rows(filtered, "doc_id", "text", "lang", "score")
        == [(0, known_text, "bb", "clash")] * 2
    )


def test_language_id_handles_ties_empty_tables_and_language_limit(spark, languages):
    tied_docs = spark.createDataFrame(
        [(1, "same", "zz", None, None), (2, "same", "yy", None, None)], DOCUMENT_SCHEMA
    )
    assert (
        rows(
            identify_languages(tied_docs, fit_languages(tied_docs)),
            "lang_pred",
            "score",
        )
        == [("yy", 0.5)] * 2
    )
    assert (
        rows(
            identify_languages(tied_docs, fit_languages(documents(spark, []))),
            "lang_pred",
            "score",
        )
        == [("und", 0)] * 2
    )
    assert rows(identify_languages(documents(spark, []), languages)) == []
    with pytest.raises(DataError):
        fit_languages(tied_docs, max_languages=1)


def test_training_sample_size_is_bounded(spark):
    models = fit_languages(
        documents(spark, [generate_text(seed, 20) for seed in range(2000)]),
        sample_bytes=20_000,
    )
    assert 20_000 <= models.tries["aa"][0].counts.sum() < 25_000
