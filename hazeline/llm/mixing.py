"""Mix sources according to target weights, in fixed-length blocks of words.

Each source's documents are concatenated and split into blocks. The output is a sequence of shards with a
fixed number of slots. Each shard samples how many of its slots each source fills. A source's slots are
then mapped through a keyed permutation of its block indices, with a new key for each pass over the
source, and joined to the blocks by index. Planning the mix does not shuffle any text.

Per-shard counts are multinomial draws conditioned on their sums, so every source meets its target word
count exactly. They are sampled by bisecting the shard range, which each task can do independently.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.errors import DataError
from hazeline.execution import checkpoint
from hazeline.functions.columns import coalesce_zero
from hazeline.llm.batches import (
    Columns,
    map_partitions,
    map_texts,
    lengths_to_offsets,
    mix64,
)
from hazeline.llm.frames import (
    fetch_documents,
    dedup_priority,
    repeat_documents,
    with_start,
)
from hazeline.llm.permutations import permute
from hazeline.llm.text_measures import let
from hazeline.llm.words import count_words

Source = str | None
SourceWeights = (
    Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]
)

MAX_SOURCES = 100_000
MAX_PASSES = 3


@dataclass(frozen=True)
class Mix:
    """A sampling plan over the corpus.

    `documents` has `doc_id`, `source`, `size`, `source_size` and the source's `target`. `spans` lists the
    contents of each `shard` and `slot`: `n_words` of a `doc_id`, starting at `first_word` and placed at `offset`.
    """

    documents: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return `documents` with the number of words sampled from each (`taken`), including repeats."""
        sampled_words = self.spans.groupBy("doc_id").agg(
            F.sum("n_words").alias("taken")
        )
        return self.documents.join(sampled_words, "doc_id", "left").withColumn(
            "taken", coalesce_zero("taken")
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return the mix as whole documents, emitting each row of `docs` once per slot that holds its first word."""
        first_spans = self.spans.filter("first_word = 0")
        return repeat_documents(
            docs,
            first_spans.groupBy("doc_id").agg(F.count("*").alias("n_copies")),
            "source",
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return the `doc_ids` and `texts` in each `shard` and `slot`, matching the target word counts exactly.

        Words keep their trailing whitespace. Each document is split once, regardless of how many slots use it.
        """

        def extract_spans(words: Column) -> Column:
            def with_text(span: Column) -> Column:
                return span.withField(
                    "text",
                    F.array_join(F.slice(words, span.first_word + 1, span.n_words), ""),
                )

            return F.transform("spans", with_text)

        spans_by_doc = self.spans.groupBy("doc_id").agg(
            F.collect_list(F.struct("*")).alias("spans")
        )
        words = F.regexp_extract_all("document.text", F.lit(r"\S+\s*"), 0)
        docs_with_spans = fetch_documents(
            docs.select("doc_id", "source", "text"), spans_by_doc, "source"
        )
        sorted_parts = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "text"))
        ).alias("parts")
        slots = (
            docs_with_spans.select(F.inline(let(words, extract_spans)))
            .groupBy("shard", "slot")
            .agg(sorted_parts)
        )
        return slots.selectExpr(
            "shard", "slot", "parts.doc_id AS doc_ids", "parts.text AS texts"
        )


def mix_sources(
    docs: DataFrame,
    weights: SourceWeights,
    share: float = 1.0,
    max_passes: int = MAX_PASSES,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> Mix:
    """Deterministically sample `share` times the word count of `docs` (`doc_id`, `source`, `text`) by source weight.

    `weights` may be a callable that receives the sources sorted by code point, nulls last. Sources without a
    weight are not sampled, and no word is sampled more than `max_passes` times. Only the last block of a pass
    or of a source's target can be partial. Raises `DataError` if there are more than `MAX_SOURCES` sources.

    Null is treated as a separate source. A text that is null or has no words has size 0 and is never sampled;
    a long text spans multiple blocks. Rows are deduplicated by id, keeping the longest text in bytes. Rows with
    a null id are dropped, and other columns are ignored. Empty input returns an empty mix.
    """
    spark = docs.sparkSession
    texts = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", "source", "text", dedup_priority("source").alias("rank")
    )
    word_counts = map_texts(
        texts, lambda batch: {"size": count_words(batch)}, "size long"
    )
    deduplicated = word_counts.groupBy("doc_id").agg(
        F.max_by(F.struct("size", "source"), "rank").alias("row")
    )
    doc_sizes = checkpoint(deduplicated.select("doc_id", "row.*"))

    size_by_source = dict(doc_sizes.groupBy("source").sum("size").take(MAX_SOURCES + 1))
    if len(size_by_source) > MAX_SOURCES:
        raise DataError(
            f"there are more than {MAX_SOURCES} sources; group them before mixing"
        )
    names = sorted(size_by_source, key=lambda name: (name is None, name))
    sizes = [size_by_source[name] for name in names]
    weight_by_source = weights(names) if callable(weights) else weights
    budget = Fraction(share) * sum(sizes)
    targets = capped_targets(
        sizes, [weight_by_source.get(name, 0) for name in names], budget, max_passes
    )
    sources = spark.createDataFrame(
        list(zip(range(len(names)), names, sizes, map(float, targets))),
        "source_no int, name string, source_size long, target double",
    )
    documents = doc_sizes.join(F.broadcast(sources), F.equal_null("source", "name"))

    non_empty_docs = documents.filter("size > 0").select("source_no", "doc_id", "size")
    doc_offsets = with_start(
        non_empty_docs, "source_no", ["doc_id"], F.col("size"), seed
    )
    slots = _assign_slots(
        spark,
        sizes,
        [round(target) for target in targets],
        block_words,
        shard_blocks,
        seed,
    )
    spans = _join_document_spans(slots, doc_offsets, block_words)
    return Mix(
        documents.select("doc_id", "source", "size", "source_size", "target"), spans
    )


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], budget: Fraction, max_passes: int
) -> list[Fraction]:
    """Allocate `budget` by weight, capping each source at `max_passes` times its size and redistributing the excess."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    active_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight
    }
    targets = [Fraction(0)] * len(sizes)
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        targets[source] = min(
            budget * active_weights[source] / remaining_weight,
            Fraction(max_passes * sizes[source]),
        )
        budget -= targets[source]
        remaining_weight -= active_weights[source]
    return targets


def shard_counts(
    quotas: np.ndarray, shard: int, shard_blocks: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-source slot counts for all preceding shards combined, and for `shard` itself."""
    low = 0
    high = -(-int(quotas.sum()) // shard_blocks)
    prior_counts = np.zeros_like(quotas)
    counts = quotas
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left_counts = draw_without_replacement(
            counts, (middle - low) * shard_blocks, rng
        )
        if shard < middle:
            high, counts = middle, left_counts
        else:
            low = middle
            prior_counts = prior_counts + left_counts
            counts = counts - left_counts
    return prior_counts, counts


def draw_without_replacement(
    counts: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Return per-category counts for an exact multivariate hypergeometric sample, with no limit on size.

    Each item is selected independently with the probability that yields `sample_size` in expectation. Any surplus or
    shortfall is corrected the same way, and the error shrinks to roughly its square root each iteration. Every step
    treats items symmetrically, so all subsets of that size are equally likely.
    """
    sampled = np.zeros_like(counts)
    while shortfall := sample_size - int(sampled.sum()):
        pool = counts - sampled if shortfall > 0 else sampled
        sampled = sampled + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / int(pool.sum())
        )
    return sampled


def _assign_slots(
    spark: SparkSession,
    sizes: Sequence[int],
    targets: Sequence[int],
    block_words: int,
    shard_blocks: int,
    seed: int,
) -> DataFrame:
    """Assign each slot of each shard a source `block` and the number of words to use from it (`length`)."""
    size = np.maximum(np.array(sizes, np.int64), 1)
    target = np.array(targets, np.int64)
    n_full_blocks = size // block_words
    n_blocks = -(-size // block_words)
    quotas = target // size * n_blocks + -(-(target % size) // block_words)

    def fill_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            prior_counts, counts = shard_counts(quotas, shard, shard_blocks, seed)
            source = np.repeat(np.arange(len(counts)), counts)
            pass_no, index = np.divmod(
                prior_counts[source]
                + np.arange(len(source))
                - lengths_to_offsets(counts)[source],
                n_blocks[source],
            )
            # A source's partial block comes last in each pass, so a slot's word offset can be derived from its index.
            remaining_words = (
                np.minimum(size[source], target[source] - pass_no * size[source])
                - index * block_words
            )
            keys = mix64(
                mix64((source + (seed << 32)).astype(np.uint64))
                + pass_no.astype(np.uint64)
            )
            is_full = index < n_full_blocks[source]
            index[is_full] = permute(
                index[is_full], n_full_blocks[source][is_full], keys[is_full]
            )
            yield {
                "shard": np.full(len(source), shard),
                "slot": np.random.default_rng([seed, shard]).permutation(len(source)),
                "source_no": source,
                "block": index,
                "length": np.minimum(remaining_words, block_words),
            }

    shards = spark.range(-(-int(quotas.sum()) // shard_blocks))
    return map_partitions(
        shards,
        fill_shards,
        "shard long, slot int, source_no int, block long, length long",
    ).hint("merge")


def _join_document_spans(
    slots: DataFrame, doc_offsets: DataFrame, block_words: int
) -> DataFrame:
    """Join each slot on block index to the document spans within the first `length` words of its block."""
    block_range = (
        f"sequence(start div {block_words}, (start + size - 1) div {block_words})"
    )
    joined = slots.join(
        doc_offsets.selectExpr("*", f"explode({block_range}) AS block"),
        ["source_no", "block"],
    )
    block_start = F.col("block") * block_words
    start = F.greatest("start", block_start)
    end = F.least(F.expr("start + size"), block_start + F.col("length"))
    return joined.filter(end > start).select(
        "shard",
        "slot",
        (start - block_start).alias("offset"),
        "doc_id",
        (start - F.col("start")).alias("first_word"),
        (end - start).alias("n_words"),
    )
