"""A keyed permutation of mixed-radix numbers, as a Spark SQL expression.

The digits at even and odd positions form the two halves of a Feistel network. Each round adds a keyed
hash of one half to the other, digit by digit and modulo each digit's radix. The result therefore has the
same radices, so no cycle walking is needed. Subtracting in reverse round order inverts the permutation.
"""

NUM_ROUNDS = 10


def let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates `value` once and binds it to `name` in `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def permute_sql(digits: str, radices: str, key: str, inverse: bool = False) -> str:
    """Build SQL applying the permutation for the string `key` to `digits`, each less than its entry in `radices`."""
    rounds = (
        f"sequence({NUM_ROUNDS - 1}, 0)"
        if inverse
        else f"sequence(0, {NUM_ROUNDS - 1})"
    )
    other_half = (
        "array_join(filter(state, (digit, place) -> place % 2 != step % 2), ',')"
    )
    digest = f"sha2(concat_ws('|', {key}, array_join(radix, ','), string(step), {other_half}), 256)"
    shift = "pmod(xxhash64(digest, place), radix[place])"
    shifted = f"pmod(digit {'-' if inverse else '+'} {shift}, radix[place])"
    round_sql = let(
        "digest",
        digest,
        f"transform(state, (digit, place) -> if(place % 2 = step % 2, {shifted}, digit))",
    )
    return let(
        "radix",
        radices,
        f"aggregate({rounds}, CAST({digits} AS array<bigint>), (state, step) -> {round_sql})",
    )
