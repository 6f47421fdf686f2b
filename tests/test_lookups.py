"""Tests that joins against large key sets, which prefilter rows to reduce the shuffle, return exact results."""

import pytest

from hazeline.sources import lookups
from tests.comparing import rows


@pytest.mark.parametrize(("few_keys", "max_words"), [(1000, 1000), (0, 1000), (0, 1)])
def test_lookups_match_plain_joins_regardless_of_filter_saturation(
    spark, monkeypatch, few_keys, max_words
):
    monkeypatch.setattr(lookups, "FEW_KEYS", few_keys)
    monkeypatch.setattr(lookups, "MAX_WORDS", max_words)
    df = spark.range(2000).selectExpr(
        "nullif(string(id % 7), '0') AS name", "int(id % 100) AS n", "id"
    )
    keys_df = spark.range(300).selectExpr(
        "nullif(string(id % 5), '0') AS name", "if(id = 1, 1L << 40, id % 41) AS n"
    )

    assert (
        rows(lookups.semi_join_keys(df, keys_df))
        == rows(df.join(keys_df, keys_df.columns, "left_semi"))
        != []
    )
    assert (
        rows(lookups.anti_join_keys(df, keys_df))
        == rows(df.join(keys_df, keys_df.columns, "left_anti"))
        != []
    )
