"""Count the words or n-grams in a corpus, and sum their weights per text.

Both operations support any vocabulary size without pruning. A bounded number of frequent keys is broadcast,
and occurrences of the remaining keys are joined to the weight table. That join is salted because a hot key
may be too long to broadcast or missing from the table.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.execution import checkpoint
from hazeline.functions.columns import coalesce_zero
from hazeline.llm.batches import (
    Columns,
    to_list_array,
    map_partitions,
    map_texts,
    run_sums,
    slice_by_text_bytes,
)
from hazeline.llm.frames import join_salted_by_sample

# The flattened keys of a batch of texts, in one or more chunks. Each chunk comes with every text's offset into it.
KeyBatches = Iterable[tuple[pa.Array, np.ndarray]]
Splitter = Callable[[pa.Array], KeyBatches]

BROADCAST_KEY_BYTES = 32


@dataclass(frozen=True)
class Weights:
    """A function that splits texts into keys, and the weight lookups for those keys.

    `frequent` is a bounded-size lookup table with `key` and `weight`. `for_rare` takes the `key`s missing
    from it and returns a table with one row for each that has a weight.
    """

    split: Splitter
    frequent: DataFrame
    for_rare: Callable[[DataFrame], DataFrame]


def count_keys(docs: DataFrame, split: Splitter, key_type: str) -> DataFrame:
    """Count occurrences (`n`) of each `key` in `text` per integer `label`, pre-aggregating before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_by_text_bytes(batches):
            labels = batch["label"].to_numpy()
            texts = batch["text"].fill_null("")
            for label in np.unique(labels):
                for chunk, _ in split(texts.filter(labels == label)):
                    keys, counts = pc.value_counts(chunk).flatten()
                    yield {"label": np.full(len(keys), label), "key": keys, "n": counts}

    partial_counts = map_partitions(
        docs.select("label", "text"),
        count_partition,
        f"label int, key {key_type}, n long",
    )
    return partial_counts.groupBy("label", "key").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` rows with short keys and the highest `n`, using a histogram of about 500 log-scale bins."""
    short_keys = counts.filter(
        F.octet_length(F.col("key").cast("string")) <= BROADCAST_KEY_BYTES
    )
    count_bin = F.floor(8 * F.log2("n"))
    remaining, is_selected = limit, F.lit(False)
    for min_bin, n_keys in sorted(
        short_keys.groupBy(count_bin).count().collect(), reverse=True
    ):
        remaining -= n_keys
        if remaining < 0:
            break
        is_selected = count_bin >= min_bin
    return short_keys.filter(is_selected)


def sum_weights(docs: DataFrame, weights: Mapping[str, Weights]) -> DataFrame:
    """Replace `text` with three columns for each name in `weights`, in a single pass.

    `<name>_keys` counts the text's keys, `<name>_found` counts those with a weight, and `<name>_sum` sums the weights.
    """
    sc = docs.sparkSession.sparkContext
    lookups = {
        name: (spec.split, sc.broadcast(spec.frequent.toArrow()))
        for name, spec in weights.items()
    }

    def sum_frequent(texts: pa.Array) -> Columns:
        return {
            f"{name}_{column}": values
            for name, (split, table) in lookups.items()
            for column, values in _sum_frequent_weights(
                split(texts), table.value
            ).items()
        }

    key_types = {
        name: dict(spec.frequent.dtypes)["key"] for name, spec in weights.items()
    }
    schema = ", ".join(
        f"{name}_keys long, {name}_found long, {name}_sum double, {name}_rare array<{key_type}>"
        for name, key_type in key_types.items()
    )
    partial_sums = checkpoint(
        map_texts(docs, sum_frequent, schema).withColumn(
            "row_id", F.monotonically_increasing_id()
        )
    )
    sums = partial_sums.drop(*(f"{name}_rare" for name in weights))
    for name, spec in weights.items():
        rare_keys = partial_sums.select(
            "row_id", F.explode(f"{name}_rare").alias("key")
        )
        rare_weights = join_salted_by_sample(
            rare_keys,
            spec.for_rare(rare_keys.select("key")),
            "key",
            F.xxhash64("row_id"),
        )
        rare_sums = rare_weights.groupBy("row_id").agg(
            F.count("weight").alias("found"), F.sum("weight").alias("sum")
        )
        totals = {
            f"{name}_{column}": F.col(f"{name}_{column}") + coalesce_zero(column)
            for column in ("found", "sum")
        }
        sums = (
            sums.join(rare_sums, "row_id", "left")
            .withColumns(totals)
            .drop("found", "sum")
        )
    return sums.drop("row_id")


def _sum_frequent_weights(key_batches: KeyBatches, table: pa.Table) -> Columns:
    n_keys = 0
    sums = 0
    rare_offsets = 0
    rare_keys = []
    for keys, offsets in key_batches:
        weights = _lookup_weights(keys, table)
        rare_indices = np.flatnonzero(np.isnan(weights))
        weights[rare_indices] = 0
        n_keys += np.diff(offsets)
        sums += run_sums(weights, offsets)
        rare_offsets += np.searchsorted(rare_indices, offsets)
        rare_keys.append(keys.take(rare_indices))
    return {
        "keys": n_keys,
        "found": n_keys - np.diff(rare_offsets),
        "sum": sums,
        "rare": to_list_array(pa.concat_arrays(rare_keys), rare_offsets),
    }


def _lookup_weights(keys: pa.Array, table: pa.Table) -> np.ndarray:
    """Return the weight of each key, or NaN if it is missing from the table."""
    encoded = keys.dictionary_encode()
    # Hash the batch side, which has fewer distinct keys than the table. Unmatched keys go to an extra trailing slot.
    indices = pc.index_in(table["key"], encoded.dictionary).fill_null(-1).to_numpy()
    weights_by_key = np.full(len(encoded.dictionary) + 1, np.nan)
    weights_by_key[indices] = table["weight"].to_numpy()
    return weights_by_key.take(encoded.indices.to_numpy())
