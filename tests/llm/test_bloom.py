import numpy as np
import pytest

from hazeline.llm.bloom import MAX_FILTER_BYTES, BloomFilter, apply_bloom_filter
from tests.comparing import rows


@pytest.fixture(scope="module")
def hashed(spark):
    return spark.range(20_000).selectExpr("id", "xxhash64(id) AS digest")


@pytest.mark.parametrize(
    "max_bytes, most_passed", [(MAX_FILTER_BYTES, 2_500), (1_000, 6_000), (0, 20_000)]
)
def test_bloom_filter_has_no_false_negatives_and_matches_local_lookup(
    hashed, max_bytes, most_passed
):
    keys_df = hashed.filter("id % 10 = 0")
    matched_ids = [i for i, _ in rows(apply_bloom_filter(hashed, keys_df, max_bytes))]
    assert (
        set(range(0, 20_000, 10)) <= set(matched_ids)
        and len(matched_ids) <= most_passed
    )

    digests = np.array([digest for _, digest in rows(hashed)]).view(np.uint64)
    assert matched_ids == list(
        np.flatnonzero(
            BloomFilter.sized_for(2_000, max_bytes).adding(keys_df).holds(digests)
        )
    )


def test_empty_bloom_filter_matches_no_rows(hashed):
    assert rows(apply_bloom_filter(hashed, hashed.limit(0))) == []
