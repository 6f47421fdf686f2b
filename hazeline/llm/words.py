"""Split, count and hash words delimited by ASCII whitespace (space, and tab through carriage return)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hazeline.llm.batches import to_byte_buffer, lengths_to_offsets


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words, with A-Z lowercased, and each text's offsets into it."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(word_lists.values).to_numpy() > 0
    return (
        word_lists.values.filter(is_word),
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )


def count_words(texts: pa.Array) -> np.ndarray:
    """Return the number of words in each text."""
    data, offsets = to_byte_buffer(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    follows_delimiter = np.concatenate([[True], is_space])
    follows_delimiter[offsets] = True
    return np.diff(
        np.searchsorted(np.flatnonzero(follows_delimiter[:-1] & ~is_space), offsets)
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64).take(
        encoded.indices.to_numpy()
    )
