"""Compare the corpus queries with brute-force reference SQL run in DuckDB."""

import math
import random
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hazeline.llm import queries
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

QUERIES_WITH_SQL = {
    "near_duplicate_groups": queries.near_duplicate_groups,
    "url_verdicts": queries.url_verdicts,
    "nearest_vectors": queries.nearest_vectors,
    "unigram_scores": queries.language_model_scores,
    "quality_counts": queries.quality_verdicts,
    "source_targets": queries.source_mix,
    "phrase_collocations": queries.phrase_collocations,
}

# These hosts and paths are synthetic test data.
HOSTS = [
    "com",
    "Example.COM",
    "www.example.com",
    "badexample.com",
    "a.net",
    "a.net:80",
    "x-ads.org",
    "roads.org",
    "",
]
PATHS = ["", "/", "/en", "/en/x", "/EN/", "/es/?q=/fr/", "#/fr/", "/a.net/fr/", "/\n/é"]


def run_corpus_sql(name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for table_name in ("documents", "pages", "embeddings"):
            connection.register(
                table_name, pq.read_table(Path(data_dir, f"{table_name}.parquet"))
            )
        return pa.table(connection.sql(queries.load_reference_sql(name)))


@pytest.fixture(scope="module")
def odd_corpus_dir(tmp_path_factory) -> str:
    rng = random.Random(1)
    text = generate_text(1, 120)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        text,
        text.upper(),
        f"{text} #1",
        f"{text}\n{text}\n{text}\r",
        "<a> " * 30,
    ]
    texts.append("New York\tTimes, new york; the É of it all. " * 120 + "la " * 110)
    urls = [
        None,
        "",
        "example.com/en/",
        *(f"https://{host}{path}" for host in HOSTS for path in PATHS),
    ]
    vectors = [[rng.randint(-2, 2) / 3 for _ in range(3)] for _ in range(200)]
    vectors[48:54] = [
        [],
        [1.0],
        None,
        [1.0, None, 1.0],
        [math.nan] * 3,
        [math.inf, 0.0, 0.0],
    ]
    tables = {
        "documents": {
            "doc_id": range(len(texts)),
            "text": texts,
            "lang": rng.choices(["aa", None], k=len(texts)),
            "source": rng.choices(["web", "Wiki", "é", "", None], k=len(texts)),
        },
        "pages": {"page_id": range(len(urls)), "url": urls},
        "embeddings": {
            "vec_id": range(-100, 100),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        },
    }
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("data", ["sample_dir", "odd_corpus_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    expected = run_corpus_sql(name, data_dir)
    assert len(expected)
    assert_same_rows(
        QUERIES_WITH_SQL[name](spark, data_dir).select(*expected.column_names), expected
    )
