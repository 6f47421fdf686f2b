"""Language identification: predict the language whose PPM model encodes a text in the fewest bits."""

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.errors import DataError
from hazeline.llm import ppm
from hazeline.llm.batches import Columns, map_texts, run_sums
from hazeline.llm.corpus_counts import count_keys

UNDETERMINED = "und"
# Documents are sampled in strata, each about 9% larger than the previous one.
STRATA_PER_DOUBLING = 8
SAMPLING_BITS = 52
PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


@dataclass(frozen=True)
class LanguageModels:
    """A frozen context trie for each language, in alphabetical order."""

    order: int
    tries: dict[str, tuple[ppm.Level, ...]]


def fit_languages(
    docs: DataFrame,
    order: int = 3,
    sample_bytes: int = 32 << 20,
    max_languages: int = 1000,
) -> LanguageModels:
    """Train one model per language on the full texts of a bounded sample of `docs` (`doc_id`, `text`, `lang`).

    `sample_bytes` is split equally across languages. Each adds strata of documents, assigned by id hash,
    until its budget is reached, so it overshoots by at most one stratum. Rows with a null language or a
    null or empty text are ignored. Raises `DataError` if there are more than `max_languages` labels.
    """
    if not 0 <= order <= ppm.MAX_ORDER:
        raise ValueError(f"order must be from 0 to {ppm.MAX_ORDER}")
    id_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - SAMPLING_BITS) + 1
    stratum = F.floor(STRATA_PER_DOUBLING * F.log2(id_hash)).alias("stratum")
    labelled_docs = docs.filter("lang IS NOT NULL AND text != ''").select(
        "lang", "text", stratum
    )
    cutoffs = _compute_stratum_cutoffs(labelled_docs, sample_bytes, max_languages)

    rows = [(label, *lang_cutoff) for label, lang_cutoff in enumerate(cutoffs.items())]
    cutoffs_df = docs.sparkSession.createDataFrame(
        rows, "label int, lang string, last_stratum long"
    )
    sample = labelled_docs.join(F.broadcast(cutoffs_df), "lang").filter(
        "stratum <= last_stratum"
    )
    counts = count_keys(sample, partial(ppm.split_grams, order=order), "long").toArrow()
    labels, grams, n = (counts[name].to_numpy() for name in ("label", "key", "n"))
    tries = {
        lang: ppm.build_trie(grams[labels == label], n[labels == label], order)
        for label, lang, _ in rows
    }
    return LanguageModels(order, tries)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return `doc_id`, `lang_pred`, its posterior `score` under equal priors, and `bits_per_byte` for each row.

    Uses only the full `text` and requires no shuffle. Ties are broken alphabetically by language.
    Predicts `und` with score 0 if the text is null or has no letters, or if `models` is empty.
    Duplicate and null ids are allowed, other columns are ignored, and empty input returns no rows.
    """
    return map_texts(
        docs.select("doc_id", "text"),
        _make_predictor(docs.sparkSession, models),
        PREDICTION_SCHEMA,
    )


def filter_by_language_confidence(
    docs: DataFrame,
    models: LanguageModels,
    min_score: float = 0.8,
    max_bits_per_byte: float = 6.0,
) -> DataFrame:
    """Keep rows with a confident language prediction, preserving all columns and setting `lang` to the prediction.

    Drops texts that have no letters, are ambiguous between languages, or compress poorly under every model.
    Rows are evaluated independently, so duplicates are preserved and empty input returns no rows.
    """
    metadata = F.struct("*").withField("text", F.lit("")).alias("document")
    predict = _make_predictor(docs.sparkSession, models)
    predictions = map_texts(
        docs.select(metadata, "text"),
        lambda texts: {"text": texts, **predict(texts)},
        f"text string, {PREDICTION_SCHEMA}",
    )
    is_confident = (F.col("score") >= min_score) & (
        F.col("bits_per_byte") <= max_bits_per_byte
    )
    restored_doc = (
        F.col("document")
        .withField("text", F.col("text"))
        .withField("lang", F.col("lang_pred"))
    )
    return (
        predictions.filter(is_confident)
        .select(restored_doc.alias("document"))
        .select("document.*")
    )


def _compute_stratum_cutoffs(
    labelled_docs: DataFrame, sample_bytes: int, max_languages: int
) -> dict[str, int]:
    max_rows = max_languages * (STRATA_PER_DOUBLING * SAMPLING_BITS + 1)
    sizes = (
        labelled_docs.groupBy("lang", "stratum")
        .agg(F.sum(F.octet_length("text")))
        .take(max_rows + 1)
    )
    n_languages = len({row.lang for row in sizes})
    if n_languages > max_languages:
        raise DataError(f"lang has more than {max_languages} distinct values")
    bytes_by_lang, cutoffs = defaultdict(int), {}
    for lang, stratum, size in sorted(sizes):
        if bytes_by_lang[lang] < sample_bytes / n_languages:
            bytes_by_lang[lang] += size
            cutoffs[lang] = stratum
    return cutoffs


def _make_predictor(
    spark: SparkSession, models: LanguageModels
) -> Callable[[pa.Array], Columns]:
    broadcast_models = spark.sparkContext.broadcast(models)
    return lambda texts: _predict(texts, broadcast_models.value)


def _predict(texts: pa.Array, models: LanguageModels) -> Columns:
    if not models.tries:
        return {
            "lang_pred": [UNDETERMINED] * len(texts),
            "score": [0.0] * len(texts),
            "bits_per_byte": [None] * len(texts),
        }
    bits = np.zeros((len(models.tries), len(texts)))
    for grams, offsets in ppm.split_grams(texts, models.order):
        encoded = grams.dictionary_encode()
        distinct, indices = (
            encoded.dictionary.to_numpy(),
            encoded.indices.to_numpy().astype(np.intp),
        )
        bits += [
            run_sums(ppm.code_lengths(trie, distinct).take(indices), offsets)
            for trie in models.tries.values()
        ]
    min_bits = bits.min(axis=0)
    has_letter = pc.match_substring_regex(texts, r"\p{L}")
    return {
        "lang_pred": pc.if_else(
            has_letter,
            pa.array(list(models.tries)).take(bits.argmin(axis=0)),
            UNDETERMINED,
        ),
        "score": pc.if_else(has_letter, 1 / np.exp2(min_bits - bits).sum(axis=0), 0.0),
        "bits_per_byte": pc.if_else(
            has_letter, min_bits / (pc.binary_length(texts).to_numpy() + 1), None
        ),
    }
