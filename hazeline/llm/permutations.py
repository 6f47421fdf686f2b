"""Keyed permutations of arbitrarily sized ranges, computed independently for each index."""

import numpy as np

from hazeline.llm.batches import mix64

NUM_ROUNDS = 6


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the permutation of `range(size)` that its key selects.

    Uses a Feistel network with the bit width rounded up to an even number, cycle-walking until the result is in range.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_index in range(NUM_ROUNDS):
            left, right = right, left ^ (
                mix64(mix64(keys[pending] + round_index) + right) & mask
            )
        values[pending] = (left << bits) | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)
