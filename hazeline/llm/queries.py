"""Queries that run each operator with its production settings on a full table in a data directory."""

import warnings
from importlib import resources
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm.collocations import rank_collocations
from hazeline.llm.frequent_phrases import frequent_phrases
from hazeline.llm.language_id import fit_languages, identify_languages
from hazeline.llm.lm_scoring import fit_language_model, score_documents
from hazeline.llm.main_text import extract_main_text, infer_wrappers
from hazeline.llm.mixing import Source, mix_sources
from hazeline.llm.near_duplicates import near_duplicates
from hazeline.llm.packing import cut_pieces, pack_pieces
from hazeline.llm.pivot_index import build_index
from hazeline.llm.pivot_search import search
from hazeline.llm.pseudonyms import pseudonymize
from hazeline.llm.quality import evaluate_quality
from hazeline.llm.url_filter import ALLOW, BLOCK, classify_urls, parse_rules, site_rule
from hazeline.llm.vectors import quantize
from hazeline.session import ARROW_DEFAULTS, apply_defaults
from hazeline.sources.storage import Location

SOURCE_WEIGHTS = (5, 2, 1)

PSEUDONYM_KEY_CONF = "spark.hazeline.pseudonym.secret"
DEMO_PSEUDONYM_KEY = "a public key, for trials only"

SITE_RULES = (
    site_rule(ALLOW, "com"),
    site_rule(BLOCK, "example.com", "/en/"),
    site_rule(ALLOW, "www.example.com", "/en/"),
    site_rule(BLOCK, "net", "/es/"),
    site_rule(BLOCK, "net", "/fr/"),
)
# Config key for the path to a file of additional rules, used instead of `url_rules.txt`.
URL_RULES_CONF = "spark.hazeline.url.rules"


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table, applying the Arrow defaults in case the session was not created by `build_session`."""
    apply_defaults(spark, ARROW_DEFAULTS)
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table}.parquet")


def load_reference_sql(name: str) -> str:
    """Load a query's DuckDB reference SQL from `sql/`. It computes the exact columns but is not designed to scale."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at a similarity threshold of 0.85 on five-word shingles."""
    return near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), threshold=0.85
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with personal data and secrets replaced by pseudonyms."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pseudonymize(docs.select("doc_id", "text"), get_pseudonym_key(spark))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    return build_packing_manifest(read_corpus_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest site `rule` matching its raw URL, falling back to its canonical URL."""
    custom_rules_path = spark.conf.get(URL_RULES_CONF, None)
    rules_file = (
        Location(spark, custom_rules_path)
        if custom_rules_path
        else resources.files(__package__) / "url_rules.txt"
    )
    rules = [*SITE_RULES, *parse_rules(rules_file.read_bytes().decode())]
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"), rules, literal_rules=SITE_RULES
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under language models trained on six sevenths of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(n_folds=7)
    scores = score_documents(docs, fit_language_model(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using language profiles fitted on the full corpus."""
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a data mix the same size as the corpus."""
    usage = mix_sources(
        read_corpus_table(spark, data_dir, "documents"), weigh_sources
    ).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five matches among all embeddings for each embedding whose id is divisible by 50."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return search(build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the corpus from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(n_folds=4)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a wrapper inferred from all pages on the same host."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages, infer_wrappers(pages))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations among two- to five-word phrases that occur at least 100 times."""
    return rank_collocations(
        frequent_phrases(read_corpus_table(spark, data_dir, "documents"))
    )


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack document pieces, replacing their token ids with a checksum to avoid shuffling the tokens."""
    return pack_pieces(
        cut_pieces(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's secret key. If unset, warn and use a public demo key that lets anyone reverse pseudonyms."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_KEY_CONF} is not set, so these pseudonyms protect nothing",
            stacklevel=2,
        )
    return key or DEMO_PSEUDONYM_KEY


def weigh_sources(sources: list[Source]) -> dict[Source, int]:
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def _is_held_out(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == 2
