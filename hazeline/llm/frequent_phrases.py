"""Count all frequent phrases exactly, using sampling and a negative border (Toivonen, 1996).

1. Sample the occurrences. Phrases that reach a lowered threshold in the sample become *candidates*.
2. A full pass counts the candidates and their *negative border*: non-candidates whose subphrases are all candidates.
3. A frequent phrase in the border is a *miss*, since longer phrases containing it were not counted. Misses become
   candidates too, and another pass counts the phrases they add to the border, until there are no misses.

Candidates are broadcast as a bounded-size Bloom filter. The border is never materialized: tasks detect its phrases
while scanning the text. A false positive only adds an extra candidate. Final counts are keyed by exact text.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.execution import checkpoint
from hazeline.llm.batches import (
    Columns,
    to_byte_buffer,
    to_binary_array,
    map_partitions,
    mix64,
    slice_by_text_bytes,
)
from hazeline.llm.bloom import BloomFilter
from hazeline.llm.language_id import UNDETERMINED
from hazeline.llm.tallies import PartialCounts, aggregate_partial_counts
from hazeline.llm.words import hash_words
from hazeline.operators.joins import union_all

# Delimiter bytes: SPACES separate the words within a clause, and STOPS separate clauses.
SPACES, STOPS = b" \t", b".,;:!?\n\x0b\x0c\r"

_LETTER, _SPACE, _STOP = range(3)
_BYTE_CLASSES = bytes(
    _STOP if byte in STOPS else _SPACE if byte in SPACES else _LETTER
    for byte in range(256)
)
_PHRASE_SCHEMA = "lang string, phrase string, frequency long"

# Creates a per-task function that returns a boolean selection mask for an array of digests.
SelectorFactory = Callable[[], Callable[[np.ndarray], np.ndarray]]


class Words(NamedTuple):
    """Tokenized texts of one language. `continues` flags words that are followed by another in the same clause."""

    lang: str
    texts: pa.Array
    digests: np.ndarray
    continues: np.ndarray


def frequent_phrases(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    sample_count: float = 10,
    lowered_count: int = 3,
    filter_bytes: int = 64 << 20,
    bucket_bytes: int = 2 << 20,
) -> DataFrame:
    """Return every `phrase` of up to `max_words` words whose `frequency` in a `lang` is at least `min_count`.

    Texts are ASCII-lowercased and split into clauses at `STOPS`. Phrases never span clauses, and overlapping
    occurrences all count. The empty phrase holds the total word count. `pass_no` is the pass that counted a phrase.

    `sample_count` is the expected number of sampled occurrences of a phrase exactly at the threshold. Phrases sampled
    at least `lowered_count` times become candidates. These two and `filter_bytes` affect cost but never the result.
    The default Bloom filter suits about 50 million candidates. Far beyond that, most phrases pass it and are counted,
    so raise `min_count` accordingly. Counts are aggregated in one bucket per `bucket_bytes` of text, which bounds
    the number of phrases per task.

    A null language is treated as `und`. Null or empty texts contribute nothing, long texts are not truncated, and
    duplicate rows are each counted. Other columns are ignored, and empty input produces no rows.
    """
    if min_count < 1 or max_words < 1:
        raise ValueError("min_count and max_words must be at least 1")
    sc = docs.sparkSession.sparkContext
    texts = docs.select(F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang"), "text")
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    share = min(sample_count / min_count, 1)
    n_buckets = n_bytes // bucket_bytes + 1
    n_sample_buckets = int(n_bytes * share) // bucket_bytes + 1
    count_sample = partial(
        _count_selected,
        chooser=partial(_make_sample_selector, share),
        max_words=max_words,
    )
    candidates = checkpoint(
        aggregate_partial_counts(
            texts,
            count_sample,
            _to_digest_columns,
            "digest long",
            n_sample_buckets,
            lowered_count,
        )
    )
    candidate_filter = sc.broadcast(
        BloomFilter.sized_for(candidates.count(), filter_bytes).adding(candidates)
    )

    pass_results, previous_filter = [], None
    while True:
        count_partition = partial(
            _count_candidates,
            proposed=candidate_filter,
            settled=previous_filter,
            max_words=max_words,
        )
        frequent = checkpoint(
            aggregate_partial_counts(
                texts,
                count_partition,
                _to_phrase_columns,
                _PHRASE_SCHEMA,
                n_buckets,
                min_count,
            )
        )
        pass_results.append(
            frequent.withColumn("pass_no", F.lit(len(pass_results) + 1))
        )

        phrase_texts = frequent.select("lang", F.col("phrase").alias("text"))
        find_misses = partial(
            _find_missed_candidates, proposed=candidate_filter, max_words=max_words
        )
        misses = checkpoint(map_partitions(phrase_texts, find_misses, "digest long"))
        if misses.isEmpty():
            return union_all(pass_results)
        previous_filter = candidate_filter
        candidate_filter = sc.broadcast(candidate_filter.value.adding(misses))


def _make_sample_selector(share: float) -> Callable[[np.ndarray], np.ndarray]:
    """Return a selector that samples each occurrence independently with probability `share`.

    A phrase concentrated in a few documents is therefore no more likely to be missed than any other.
    """
    rng = np.random.default_rng(TaskContext.get().partitionId())
    return lambda digests: rng.random(len(digests)) < share


def _make_non_candidate_selector(
    proposed: Broadcast,
) -> Callable[[np.ndarray], np.ndarray]:
    return lambda digests: ~proposed.value.holds(digests)


def _count_selected(
    batches: Iterator[pa.RecordBatch], chooser: SelectorFactory, max_words: int
) -> Iterator[PartialCounts]:
    """Count the selected occurrences of phrases shorter than `max_words`, keyed by digest only."""
    selector = chooser()
    for words in _words_by_language(batches):
        digests = words.digests
        is_phrase = np.ones(len(words.digests), bool)
        for n_words in range(1, max_words):
            unique_digests, counts = np.unique(
                digests[is_phrase & selector(digests)], return_counts=True
            )
            yield PartialCounts(
                "",
                to_binary_array(unique_digests, np.arange(len(unique_digests) + 1)),
                unique_digests,
                counts,
            )
            digests = _extend_digests(digests[:-1], words.digests[n_words:])
            is_phrase = is_phrase[:-1] & words.continues[n_words - 1 : -1]


def _find_missed_candidates(
    batches: Iterator[pa.RecordBatch], proposed: Broadcast, max_words: int
) -> Iterator[Columns]:
    for partial_counts in _count_selected(
        batches, partial(_make_non_candidate_selector, proposed), max_words
    ):
        yield {"digest": partial_counts.digests.view(np.int64)}


def _to_digest_columns(scope: str, digests: pa.Array, totals: np.ndarray) -> Columns:
    return {"digest": to_byte_buffer(digests)[0].view(np.int64)}


def _to_phrase_columns(lang: str, phrases: pa.Array, totals: np.ndarray) -> Columns:
    return {
        "lang": pa.repeat(lang, len(phrases)),
        "phrase": phrases,
        "frequency": totals,
    }


def _count_candidates(
    batches: Iterator[pa.RecordBatch],
    proposed: Broadcast,
    settled: Broadcast | None,
    max_words: int,
) -> Iterator[PartialCounts]:
    """Count phrases whose subphrases are all in the candidate filter `proposed`.

    Phrases whose subphrases are all in `settled`, the previous pass's filter, were already counted and are skipped.
    """
    for words in _words_by_language(batches):
        starts = np.arange(len(words.digests))
        digests = words.digests
        is_new = np.full(len(starts), settled is None)
        if settled is None:
            yield PartialCounts(
                words.lang,
                pa.array([""]),
                np.zeros(1, np.uint64),
                np.array([len(starts)]),
            )
            yield _build_tally(words, starts, digests, 1)
        for n_words in range(2, max_words + 1):
            is_candidate = proposed.value.holds(digests)
            if settled:
                is_new |= ~settled.value.holds(digests)
            overlaps_next = (np.diff(starts) == 1) & words.continues[starts[:-1]]
            extendable = np.flatnonzero(
                is_candidate[:-1] & is_candidate[1:] & overlaps_next
            )
            starts = starts[extendable]
            is_new = is_new[extendable] | is_new[extendable + 1]
            digests = _extend_digests(
                digests[extendable], words.digests[starts + n_words - 1]
            )
            yield _build_tally(words, starts[is_new], digests[is_new], n_words)


def _build_tally(
    words: Words, starts: np.ndarray, digests: np.ndarray, n_words: int
) -> PartialCounts:
    parts = [words.texts.take(starts + offset) for offset in range(n_words)]
    phrases = (
        pc.binary_join_element_wise(*parts, " ") if n_words > 1 else parts[0]
    ).dictionary_encode()
    indices = phrases.indices.to_numpy()
    unique_digests = np.empty(len(phrases.dictionary), np.uint64)
    unique_digests[indices] = digests
    return PartialCounts(
        words.lang, phrases.dictionary, unique_digests, np.bincount(indices)
    )


def _extend_digests(phrases: np.ndarray, next_words: np.ndarray) -> np.ndarray:
    return mix64(phrases) + next_words


def _words_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    for batch in slice_by_text_bytes(batches):
        for lang in batch["lang"].unique():
            yield _tokenize(
                lang.as_py(),
                batch["text"].filter(pc.equal(batch["lang"], lang)).fill_null(""),
            )


def _tokenize(lang: str, texts: pa.Array) -> Words:
    data, offsets = to_byte_buffer(pc.ascii_lower(texts))
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_letter = byte_classes == _LETTER
    follows_boundary = np.concatenate([[True], ~is_letter])
    follows_boundary[offsets] = True
    letters = data[is_letter]
    words = to_binary_array(
        letters,
        np.append(np.flatnonzero(follows_boundary[:-1][is_letter]), len(letters)),
    )

    starts = np.flatnonzero(follows_boundary[:-1] & is_letter)
    stops = np.flatnonzero(byte_classes == _STOP)
    is_clause_start = np.zeros(len(starts) + 1, bool)
    is_clause_start[np.searchsorted(starts, np.concatenate([stops, offsets]))] = True
    digests = hash_words(words) ^ np.uint64(
        xxhash.xxh3_64_intdigest(lang.encode(), seed=1)
    )
    return Words(lang, words.cast(pa.string()), digests, ~is_clause_start[1:])
