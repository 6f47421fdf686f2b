"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are written to shared storage as Parquet and
read back, so losing an executor recomputes at most part of one stage. Every stage drops input columns
outside the document schema and returns an empty DataFrame for empty input.
"""

import argparse
import sys
import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm.language_id import fit_languages, filter_by_language_confidence
from hazeline.llm.mixing import MAX_PASSES, mix_sources
from hazeline.llm.near_duplicates import drop_near_duplicates
from hazeline.llm.packing import pack_documents
from hazeline.llm.pseudonyms import pseudonymize
from hazeline.llm.queries import (
    PSEUDONYM_KEY_CONF,
    get_pseudonym_key,
    read_corpus_table,
    weigh_sources,
)
from hazeline.session import ARROW_DEFAULTS, apply_defaults, build_session
from hazeline.sources.outputs import OutputFolder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the labelled languages, and assign the predicted label.

    Texts that are null, empty or have no letters are dropped; long texts are classified without truncation.
    Duplicate rows and null ids are kept. If there are no labelled documents to train on, warn and keep every text
    that contains a letter.
    """
    docs = _prepare_input(spark, docs)
    models = fit_languages(docs)
    if not models.tries:
        warnings.warn(
            "no document has both a text and a language, so none is rejected for its language",
            stacklevel=2,
        )
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return filter_by_language_confidence(docs, models)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping a single row with the smallest id from each near-duplicate cluster.

    Long texts are compared without truncation. Texts that are null or have no words never match and are kept.
    Rows with a null id are dropped.
    """
    return drop_near_duplicates(_prepare_input(spark, docs))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII and secrets throughout each text, regardless of its length.

    All rows are kept, including duplicates. Null and empty texts are unchanged; `n_chars` is recomputed for
    modified texts.
    """
    pseudonymized = pseudonymize(_prepare_input(spark, docs), get_pseudonym_key(spark))
    n_chars = F.when(F.col("n_pseudonyms") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return pseudonymized.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to three times) to approximate the target source weights.

    Rows with a null id, null text or no words are dropped. Long texts are never truncated. Rows with the same id
    count as one document. A null source is weighted like any other source.
    """
    docs = _prepare_input(spark, docs)
    return mix_sources(docs, weigh_sources).whole_documents(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into shuffled training sequences of up to 2,048 16-bit token ids.

    Every row is packed, and upsampled copies of a document never share a sequence. A null or empty text produces
    only the end-of-document token, and long texts are split into chunks.
    """
    return pack_documents(_prepare_input(spark, docs), id_bytes=2, rounds=MAX_PASSES)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("pii", replace_personal_data),
    ("mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, writing each output to `out_dir` or a new shared directory."""
    out = OutputFolder(spark, out_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = out.write_table(name, stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the pipeline from the command line. Return exit code 2 if the output would be unsuitable for training."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--out", required=True, help="folder for the table of each stage"
    )
    args = parser.parse_args(argv)
    spark = spark or build_session()
    if validation_error := _validate_input(spark, args.data):
        print(f"corpus_pipeline: {validation_error}", file=sys.stderr)
        return 2
    run(spark, args.data, args.out).selectExpr(
        "count(*) AS n_sequences", "sum(n_tokens) AS n_tokens"
    ).show()
    return 0


def _prepare_input(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Apply the Arrow defaults and select the document columns.

    The defaults are set here because a stage may run standalone in a session not created by `build_session`.
    """
    apply_defaults(spark, ARROW_DEFAULTS)
    return docs.select(*DOCUMENT_COLUMNS)


def _validate_input(spark: SparkSession, data_dir: str) -> str | None:
    if not spark.conf.get(PSEUDONYM_KEY_CONF, None):
        return f"set {PSEUDONYM_KEY_CONF}, or anyone could undo the pseudonyms"
    if (
        read_corpus_table(spark, data_dir, "documents")
        .filter("lang IS NOT NULL AND text != ''")
        .isEmpty()
    ):
        return (
            "no document has both a text and a language, so no language can be learnt"
        )
    return None


if __name__ == "__main__":
    sys.exit(main())
