"""Tokenization using a `tokenizers` file, with caching to avoid re-encoding repeated words."""

import json
import os
import re
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from hazeline.llm.batches import (
    to_byte_buffer,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
CACHE_BYTES = 48 << 20
MAX_CACHE_ARRAYS = 1000
CHUNKS_PER_CALL = 64


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer's JSON definition. Defaults to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> "Encoder":
    """Return the worker's encoder, cached across tasks. It defaults to one thread because a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


class Encoder:
    """Caching encoder that produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    Byte-level BPE never merges a visible character with a following space. Texts are split into chunks
    at these boundaries, and only chunks missing from a bounded cache are tokenized.
    Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cuts_at_spaces = _is_plain_byte_level(json.loads(definition))
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self.cached_chunks = pa.chunked_array([], pa.large_binary())
        self.cached_ids = pa.chunked_array([], pa.list_(pa.uint32()))
        self.cache_room = CACHE_BYTES

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offsets into it."""
        if not self.cuts_at_spaces:
            return self._tokenize(texts)
        data, offsets = to_byte_buffer(texts)
        is_boundary = _safe_split_mask(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, boundaries).dictionary_encode()
        ids = self._chunk_ids(chunks.dictionary).take(chunks.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(boundaries, offsets)
        ].astype(np.int64)

    def _chunk_ids(self, chunks: pa.Array) -> pa.Array:
        positions = pc.index_in(self.cached_chunks, chunks)
        cache_hits = positions.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(chunks)), cache_hits)
        new_chunks = chunks.take(cache_misses)
        new_ids = self._tokenize_chunks(new_chunks)
        ids = pa.concat_arrays(
            [*self.cached_ids.filter(positions.is_valid()).chunks, new_ids]
        )
        if (
            len(cache_misses)
            and (n_bytes := new_chunks.nbytes + new_ids.nbytes) <= self.cache_room
        ):
            self.cached_chunks, self.cached_ids, self.cache_room = (
                pa.chunked_array([*self.cached_chunks.chunks, new_chunks]),
                pa.chunked_array([*self.cached_ids.chunks, new_ids]),
                self.cache_room - max(n_bytes, CACHE_BYTES // MAX_CACHE_ARRAYS),
            )
        return ids.take(np.argsort(np.concatenate([cache_hits, cache_misses])))

    def _tokenize_chunks(self, chunks: pa.Array) -> pa.Array:
        """Concatenate chunks at safe boundaries, tokenize them, and split the ids per chunk by token byte length."""
        data, offsets = to_byte_buffer(chunks)
        must_split = ~_safe_split_mask(data)[offsets]
        must_split[::CHUNKS_PER_CALL] = True
        ids, _ = self._tokenize(
            to_binary_array(data, offsets[must_split]).cast(pa.large_string())
        )
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)
        )

    def _tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self.tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            [len(row) for row in ids]
        )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 to `len(data)` marking guaranteed byte-level BPE token boundaries.

    A token always starts at ASCII whitespace after a visible character, and at a comma or period after an ASCII
    letter. A multi-byte character counts as visible only if no whitespace character shares its leading byte.
    """
    ends_visible = (data > 0x20) & (data < 0x7F)
    ends_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    ends_visible[2:] |= (data[:-2] == 0xE0) | (
        (data[:-2] >= 0xE4) & (data[:-2] <= 0xEF)
    )
    prev_lower, current = data[:-1] | 0x20, data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_visible[:-1] & (
        (current == 0x20) | ((current >= 0x09) & (current <= 0x0D))
    )
    is_boundary[1:-1] |= (
        (prev_lower >= ord("a"))
        & (prev_lower <= ord("z"))
        & ((current == ord(",")) | (current == ord(".")))
    )
    return is_boundary


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(map(_stays_in_one_chunk, definition.get("added_tokens", [])))
    )


def _stays_in_one_chunk(token: dict) -> bool:
    return not (
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or re.search("[^!-~]|[,.]", token["content"])
    )
