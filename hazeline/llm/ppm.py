"""Byte-level prediction by partial matching (PPM) with static counts.

A *gram* is a byte and its preceding context, packed big-endian into an integer. Each byte is coded
in the longest context where it has been seen. Every longer context costs an escape, weighted by its
number of distinct bytes (method C), and those bytes are excluded from the shorter contexts.
With static counts, the cost of a position depends only on its gram, so each gram is scored once.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hazeline.llm.batches import to_byte_buffer

ALPHABET = 256
# This byte never occurs in UTF-8. It pads the context at the start of a text and serves as the end-of-text symbol.
BOUNDARY = 0xFF
MAX_ORDER = 6
GRAMS_AT_ONCE = 4 << 20


class Level(NamedTuple):
    """One level of the context trie, with its grams and contexts stored as sorted arrays."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    n_symbols: np.ndarray
    # Total count of each context's bytes in the next shorter context, which is excluded after an escape.
    excluded: np.ndarray


def split_grams(texts: pa.Array, order: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield chunks of grams, one gram per byte and end of text, with the offsets of all texts within each chunk."""
    data, offsets = to_byte_buffer(texts)
    gram_size = order + 1
    padded = np.concatenate(
        [
            np.insert(data, np.repeat(offsets, gram_size), BOUNDARY),
            np.zeros(8, np.uint8),
        ]
    )
    windows = np.ndarray(
        len(data) + gram_size * len(texts), ">u8", padded, offset=1, strides=(1,)
    )
    is_coded = np.ones(len(windows), bool)
    text_ends = offsets[1:] + gram_size * np.arange(len(texts))
    is_coded[text_ends[:, None] + np.arange(1, gram_size)] = False
    gram_offsets = offsets + np.arange(len(offsets))
    for chunk_start in range(0, len(windows), GRAMS_AT_ONCE):
        chunk = slice(chunk_start, chunk_start + GRAMS_AT_ONCE)
        grams = (windows[chunk] >> np.uint64(64 - 8 * gram_size))[is_coded[chunk]]
        yield pa.array(grams.view(np.int64)), gram_offsets.clip(0, len(grams))
        gram_offsets = gram_offsets - len(grams)


def build_trie(
    grams: np.ndarray, counts: np.ndarray, order: int, top: tuple[Level, ...] = ()
) -> tuple[Level, ...]:
    """Build trie levels 0 to `order` from the counts of the highest-order grams.

    If the `top` levels of a larger trie are given, extend them with the subtree containing `grams`.
    """
    levels = list(top)
    for depth in range(len(top), order + 1):
        keys, key_indices = np.unique(
            _truncate_grams(grams, depth), return_inverse=True
        )
        key_counts = np.bincount(key_indices, counts, len(keys))
        contexts, context_indices, n_symbols = np.unique(
            keys >> 8, return_inverse=True, return_counts=True
        )
        parent = levels[-1] if depth else None
        (parent_counts,) = (
            _lookup_sorted(
                parent.grams, _truncate_grams(keys, depth - 1), parent.counts
            )
            if parent
            else (key_counts,)
        )
        totals, excluded = (
            np.bincount(context_indices, values, len(contexts))
            for values in (key_counts, parent_counts)
        )
        levels.append(Level(keys, key_counts, contexts, totals, n_symbols, excluded))
    return tuple(levels)


def code_lengths(trie: tuple[Level, ...], grams: np.ndarray) -> np.ndarray:
    """Return the code length, in bits, of the last byte of each gram.

    A context's bytes all occur in the next shorter context, so only the latest escape's exclusions are needed.
    """
    bits = np.zeros(len(grams))
    pending = np.arange(len(grams))
    excluded_total = excluded_symbols = np.zeros(len(grams))
    for depth, level in reversed(list(enumerate(trie))):
        keys = _truncate_grams(grams[pending], depth)
        (count,) = _lookup_sorted(level.grams, keys, level.counts)
        total, n_symbols, excluded = _lookup_sorted(
            level.contexts, keys >> 8, level.totals, level.n_symbols, level.excluded
        )
        escape_count = n_symbols - excluded_symbols
        # A context with no new bytes escapes with probability 1, which costs no bits.
        denominator = total - excluded_total + escape_count
        numerator = np.where(count > 0, count, escape_count)
        bits[pending] += np.log2(np.maximum(denominator, 1) / np.maximum(numerator, 1))
        escaped = count == 0
        pending = pending[escaped]
        excluded_total = excluded[escaped]
        excluded_symbols = n_symbols[escaped]
    bits[pending] += np.log2(ALPHABET - excluded_symbols)
    return bits


def _truncate_grams(grams: np.ndarray, order: int) -> np.ndarray:
    return grams & (ALPHABET ** (order + 1) - 1)


def _lookup_sorted(
    keys: np.ndarray, lookup_keys: np.ndarray, *columns: np.ndarray
) -> list[np.ndarray]:
    """Find `lookup_keys` in the sorted `keys` and return each column's values, with 0 for missing keys."""
    if not len(keys):
        return [np.zeros(len(lookup_keys)) for _ in columns]
    indices = np.minimum(np.searchsorted(keys, lookup_keys), len(keys) - 1)
    found = keys[indices] == lookup_keys
    return [column[indices] * found for column in columns]
