"""Score texts with a byte-level PPM model trained on a corpus, alongside a word unigram baseline.

The model is a distributed table of n-gram counts and is never collected. Its trie is partitioned by the
last two bytes of the context, which all longer contexts on an escape path share. Only the top two levels
(at most 65,536 counts) are broadcast. A subtree has at most 256 ** (order - 1) n-grams.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.execution import checkpoint
from hazeline.functions.columns import coalesce_zero
from hazeline.llm import ppm
from hazeline.llm.batches import Columns, map_partitions, rebatch_by_group
from hazeline.llm.corpus_counts import (
    KeyBatches,
    Weights,
    count_keys,
    most_frequent,
    sum_weights,
)
from hazeline.llm.words import split_words

ORDERS = range(1, 5)


@dataclass(frozen=True)
class LanguageModel:
    """Counts (`key`, `n`) of all n-grams and words in the training texts. Both tables can be saved and reused."""

    order: int
    grams: DataFrame
    words: DataFrame


def fit_language_model(docs: DataFrame, order: int = 4) -> LanguageModel:
    """Count n-grams and words in each full `text`, including duplicates.

    Null text is treated as empty, and other columns are ignored.
    """
    if order not in ORDERS:
        raise ValueError(
            f"order must be from {ORDERS[0]} to {ORDERS[-1]}, so that a subtree fits in one task"
        )
    texts = docs.select(F.lit(0).alias("label"), "text")
    grams = count_keys(texts, partial(ppm.split_grams, order=order), "long")
    words = count_keys(texts, _word_batches, "string")
    return LanguageModel(
        order, checkpoint(grams.drop("label")), checkpoint(words.drop("label"))
    )


def score_documents(
    docs: DataFrame, model: LanguageModel, broadcast_keys: int = 1 << 20
) -> DataFrame:
    """Score each row's full `text`. `broadcast_keys` trades memory for shuffle and doesn't change the result.

    Returns `doc_id` and:

    - `score`: the PPM log10 probability of the text's bytes and end marker, also reported as `bits_per_byte`.
    - `base_score`: the same under add-one smoothed unigrams of lower-cased words, with one end token per text.
    - `n_tokens`, `n_known` and `train_tokens`: the number of word and end tokens in the text, how many of
      them were seen in training, and the total number of training tokens.

    Null text is scored as empty. Rows are scored independently, so duplicate and null ids are allowed. Other
    columns are ignored, and empty input returns no rows. A model trained on no data assigns 8 bits to every byte.
    """
    top_levels = _build_top_levels(model)
    n_texts = int(top_levels[0].counts[top_levels[0].grams == ppm.BOUNDARY].sum())
    n_words, vocab_size = model.words.agg(
        coalesce_zero(F.sum("n")), F.count("*")
    ).first()
    has_end_token = int(n_texts > 0)
    log_normalizer = math.log10(n_words + n_texts + vocab_size + has_end_token + 1)

    score_grams = partial(
        _compute_gram_code_lengths,
        model=model,
        top=docs.sparkSession.sparkContext.broadcast(top_levels),
    )
    frequent_grams = score_grams(most_frequent(model.grams, broadcast_keys))
    log_count_exprs = ("key", "log10(n + 1) AS weight")
    frequent_words = most_frequent(model.words, broadcast_keys).selectExpr(
        *log_count_exprs
    )
    weights = {
        "gram": Weights(
            partial(ppm.split_grams, order=model.order), frequent_grams, score_grams
        ),
        "word": Weights(
            _word_batches,
            frequent_words,
            lambda _: model.words.selectExpr(*log_count_exprs),
        ),
    }
    n_tokens = F.col("word_keys") + 1
    return sum_weights(docs.select("doc_id", "text"), weights).select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (F.col("word_found") + has_end_token).alias("n_known"),
        F.lit(n_words + n_texts).cast("long").alias("train_tokens"),
        (F.col("word_sum") + math.log10(n_texts + 1) - n_tokens * log_normalizer).alias(
            "base_score"
        ),
        (F.col("gram_sum") * -math.log10(2)).alias("score"),
        (F.col("gram_sum") / F.col("gram_keys")).alias("bits_per_byte"),
    )


def _word_batches(texts: pa.Array) -> KeyBatches:
    return [split_words(texts)]


def _build_top_levels(model: LanguageModel) -> tuple[ppm.Level, ...]:
    bigrams = (
        model.grams.groupBy(F.expr("key & 65535").alias("key"))
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    return ppm.build_trie(bigrams["key"].to_numpy(), bigrams["n"].to_numpy(), order=1)


def _compute_gram_code_lengths(
    wanted: DataFrame, model: LanguageModel, top: Broadcast
) -> DataFrame:
    """Compute the code length of each distinct n-gram in `wanted`, in the partition that holds its subtree."""
    order = model.order

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows, _ in rebatch_by_group(batches, ["subtree"]):
            grams = rows["key"].to_numpy()
            counts = rows["n"].to_numpy()
            trie = ppm.build_trie(
                grams[counts > 0], counts[counts > 0], order, top.value
            )
            query_grams = np.sort(grams[counts == 0])
            yield {"key": query_grams, "weight": ppm.code_lengths(trie, query_grams)}

    rows = model.grams.select("key", "n").union(
        wanted.selectExpr("key", "0L").distinct()
    )
    subtrees = rows.withColumn(
        "subtree", F.expr("shiftright(key, 8) & 65535")
    ).repartition("subtree")
    return map_partitions(
        subtrees.sortWithinPartitions("subtree"),
        score_partition,
        "key long, weight double",
    )
