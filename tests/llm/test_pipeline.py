import warnings
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from hazeline.llm.queries import PSEUDONYM_KEY_CONF
from tests.comparing import rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.llm.plain_pseudonyms import reference_pseudonymize
from tests.llm.test_packing import expected_pieces

# Dummy key and email address, used only in tests.
KEY, ADDRESS = "test key", "kalo.mi@example.com"

LONG_TEXT = f"{generate_text(1, 30_000)} {ADDRESS}"
EDGE_CASE_ROWS = {
    "all null": (None, None, None, None, None),
    "null id": (None, generate_text(2, 50), "aa", "web", 1),
    "null text": (1, None, "aa", "web", 1),
    "empty": (2, "", "aa", "web", 0),
    "blank": (3, " \n", None, "web", 2),
    "long": (4, LONG_TEXT, "aa", None, None),
}


@pytest.fixture(autouse=True)
def secret_key(spark):
    spark.conf.set(PSEUDONYM_KEY_CONF, KEY)
    yield
    spark.conf.unset(PSEUDONYM_KEY_CONF)


@pytest.fixture
def odd_docs(spark):
    """Return a DataFrame with two copies of each edge-case row."""
    docs = spark.createDataFrame(list(EDGE_CASE_ROWS.values()) * 2, DOCUMENT_SCHEMA)
    return with_clashing_columns(
        docs, "score", "kept", "n_pseudonyms", "size", "piece", "n_copies"
    )


def assert_texts_packed(sequences, texts):
    packed_pieces = []
    for _, token_ids, _, doc_ids, pieces, offsets in rows(sequences):
        piece_keys = [key for key in zip(doc_ids, pieces) if key[0] is not None]
        assert len(set(piece_keys)) == len(piece_keys)
        parts = np.split(np.frombuffer(token_ids, "<u2").astype("<u4"), offsets[1:])
        packed_pieces += zip(doc_ids, pieces, (part.tobytes() for part in parts))
    assert Counter(packed_pieces) == Counter(
        (doc_id, piece, token_ids)
        for doc_id, piece, _, _, token_ids in expected_pieces(texts, 2048)
    )


def test_pipeline_applies_every_stage(spark, tmp_path, out_dir):
    input_rows = [
        (
            i,
            generate_text(i, 300, "aa" if i % 2 else "bb"),
            "aa" if i % 2 else "bb",
            "rare" if i < 3 else "web",
        )
        for i in range(40)
    ]
    input_rows[1] = (1, f"{input_rows[1][1]} {ADDRESS}", None, "rare")
    input_rows += [
        (50, input_rows[0][1] + " tz", "bb", "web"),
        (51, "12 34", "aa", "web"),
        (52, None, None, None),
    ]
    spark.createDataFrame(
        [(*row, None) for row in input_rows], DOCUMENT_SCHEMA
    ).write.parquet(str(tmp_path / "documents.parquet"))

    assert corpus_pipeline.main(["--data", str(tmp_path), "--out", out_dir], spark) == 0
    identified, deduplicated, pseudonymized, mixed, sequences = (
        spark.read.parquet(f"{out_dir}/{name}.parquet")
        for name, _ in corpus_pipeline.STAGES
    )
    assert rows(identified, "doc_id", "lang") == [
        (i, "aa" if i % 2 else "bb") for i in [*range(40), 50]
    ]
    assert (
        rows(deduplicated, "doc_id")
        == rows(pseudonymized, "doc_id")
        == [(i,) for i in range(40)]
    )
    assert [
        (doc_id, ADDRESS in text)
        for doc_id, text in rows(
            pseudonymized.exceptAll(deduplicated), "doc_id", "text"
        )
    ] == [(1, False)]
    copy_counts = Counter(doc_id for (doc_id,) in rows(mixed, "doc_id"))
    assert [copy_counts[i] for i in range(3)] == [3, 3, 3] and len(copy_counts) < 40
    assert mixed.subtract(pseudonymized).isEmpty()
    assert_texts_packed(sequences, rows(mixed, "doc_id", "text"))


@pytest.mark.parametrize(
    "name, survivors",
    [
        ("language_id", {"null id": 2, "long": 2}),
        ("near_dedup", {"null text": 1, "empty": 1, "blank": 1, "long": 1}),
        (
            "pii",
            {
                "all null": 2,
                "null id": 2,
                "null text": 2,
                "empty": 2,
                "blank": 2,
                "private": 2,
            },
        ),
        ("mixing", {"long": 1}),
    ],
)
def test_stage_retains_expected_edge_case_rows(spark, odd_docs, name, survivors):
    pseudonymized_text = LONG_TEXT.replace(
        ADDRESS, reference_pseudonymize(ADDRESS, KEY)
    )
    rows_by_case = EDGE_CASE_ROWS | {
        "private": (4, pseudonymized_text, "aa", None, len(pseudonymized_text))
    }
    result = dict(corpus_pipeline.STAGES)[name](spark, odd_docs, "")
    assert result.dtypes == documents(spark, []).dtypes
    assert Counter(rows(result)) == {
        rows_by_case[case]: count for case, count in survivors.items()
    }


def test_packs_all_edge_case_rows(spark, odd_docs):
    assert_texts_packed(
        corpus_pipeline.pack_into_sequences(spark, odd_docs, ""),
        rows(odd_docs, "doc_id", "text"),
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_produces_empty_output(spark, name, stage):
    with warnings.catch_warnings(action="ignore"):
        assert rows(stage(spark, documents(spark, []), "")) == []


def test_cli_fails_without_language_labels_or_secret_key(spark, tmp_path, capsys):
    docs = documents(spark, [generate_text(1, 20), "12 34", None], lang=None)
    with pytest.warns(UserWarning, match="none is rejected"):
        assert rows(
            corpus_pipeline.keep_known_languages(spark, docs, ""), "doc_id", "lang"
        ) == [(0, None)]

    docs.write.parquet(str(tmp_path / "documents.parquet"))
    argv = ["--data", str(tmp_path), "--out", str(tmp_path / "out")]
    assert (
        corpus_pipeline.main(argv, spark) == 2
        and "no language can be learnt" in capsys.readouterr().err
    )
    spark.conf.unset(PSEUDONYM_KEY_CONF)
    assert (
        corpus_pipeline.main(argv, spark) == 2
        and PSEUDONYM_KEY_CONF in capsys.readouterr().err
    )
    assert not (tmp_path / "out").exists()
