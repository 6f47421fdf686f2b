"""Rank frequent phrases by how much more often they occur than their parts would co-occur by chance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.llm.frames import join_salted
from hazeline.operators.joins import broadcast_if_small

# Each language is first ranked in this many hash buckets, so its final sort sees at most RANKING_SLICES * `limit` rows.
RANKING_SLICES = 256


def rank_collocations(
    phrases: DataFrame, limit: int = 2000, cover_percent: int = 100
) -> DataFrame:
    """Return the top `limit` multi-word phrases per `lang` from the output of `frequent_phrases`.

    For a phrase that occurs `a` times in `n` words and splits into two parts that occur `l` and `r` times, `score`
    is floor(1000 a n / (l r)), computed exactly. The lowest-scoring split is used, with ties going to the first.
    A phrase is dropped if a longer one containing it accounts for at least `cover_percent` of its occurrences.
    The one-based `rank` orders by descending score, descending `a`, then the bytes of `phrase`. Languages with no
    multi-word phrases produce no rows.
    """
    counts = phrases.select("lang", "phrase", "frequency")
    totals = broadcast_if_small(
        counts.filter("phrase = ''").selectExpr("lang", "frequency AS n")
    )
    candidates = counts.filter("contains(phrase, ' ')").selectExpr(
        "lang", "phrase", "frequency AS a", "size(split(phrase, ' ')) AS n_words"
    )
    scored = _find_weakest_splits(
        _drop_subsumed_phrases(candidates, cover_percent).join(totals, "lang"), counts
    )

    for partition_cols in (
        ["lang", F.pmod(F.xxhash64("phrase"), RANKING_SLICES)],
        ["lang"],
    ):
        rank_window = Window.partitionBy(*partition_cols).orderBy(
            F.desc("score"), F.desc("a"), "phrase"
        )
        scored = scored.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= limit
        )
    return scored.select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def _drop_subsumed_phrases(candidates: DataFrame, cover_percent: int) -> DataFrame:
    """Drop phrases for which a longer phrase accounts for at least `cover_percent` of the occurrences.

    Only one-word extensions are checked, since no longer extension can be more frequent than all of them.
    """
    subphrase_sql = "explode(array(substring_index(phrase, ' ', n_words - 1), substring_index(phrase, ' ', 1 - n_words)))"
    subphrases = candidates.filter("n_words > 2").selectExpr(
        "lang", "a", f"{subphrase_sql} AS phrase"
    )
    max_extension_counts = subphrases.groupBy("lang", "phrase").agg(
        F.max("a").alias("cover")
    )
    joined = candidates.join(max_extension_counts, ["lang", "phrase"], "left")
    return joined.filter(f"cover IS NULL OR 100 * cover < {cover_percent} * a").drop(
        "cover"
    )


def _find_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Find the lowest-scoring split of each phrase.

    A more frequent part can be the prefix or suffix of more phrases, so the joins are salted by part frequency.
    """
    splits = candidates.selectExpr("*", "explode(sequence(1, n_words - 1)) AS cut")
    part_counts = counts.filter("phrase != ''").select(
        F.array("lang", "phrase"), "frequency"
    )
    for frequency_col, n_words_sql in (("l", "cut"), ("r", "cut - n_words")):
        splits = splits.withColumn(
            "part", F.expr(f"array(lang, substring_index(phrase, ' ', {n_words_sql}))")
        )
        splits = join_salted(
            splits,
            part_counts.toDF("part", frequency_col),
            "part",
            frequency_col,
            F.xxhash64("phrase"),
        )
    score_sql = (
        "(CAST(a AS decimal(19, 0)) * 1000 * n) div (CAST(l AS decimal(19, 0)) * r)"
    )
    weakest_split = F.expr(f"min(struct({score_sql} AS score, cut, l, r)) AS weakest")
    return (
        splits.groupBy("lang", "phrase", "a", "n")
        .agg(weakest_split)
        .select("lang", "phrase", "a", "n", "weakest.*")
    )
