from itertools import groupby, pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hazeline.llm.batches import slice_by_text_bytes, rebatch_by_group


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(0, 1)), max_size=40).map(sorted),
    st.integers(1, 9),
)
def test_rebatch_preserves_groups_across_batch_boundaries(keys, batch_size):
    batches = pa.Table.from_pylist([{"a": a, "b": b} for a, b in keys]).to_batches(
        batch_size
    )
    actual_groups = [
        [(row["a"], row["b"]) for row in rows[start:end].to_pylist()]
        for rows, offsets in rebatch_by_group(batches, ["a", "b"])
        for start, end in pairwise(offsets.tolist())
    ]
    assert actual_groups == [list(group) for _, group in groupby(keys)]


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text(max_size=30), min_size=1), st.integers(1, 50))
def test_slices_preserve_texts_and_respect_byte_limit(texts, byte_limit):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    slices = [
        chunk["text"].to_pylist() for chunk in slice_by_text_bytes([batch], byte_limit)
    ]
    assert [text for chunk in slices for text in chunk] == texts
    assert all(
        sum(len((text or "").encode()) for text in chunk[:-1]) <= byte_limit
        for chunk in slices
    )
