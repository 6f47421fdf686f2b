"""Synthetic test documents and reference implementations of word tokenization."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Covers null, empty and whitespace-only text, non-ASCII text and control characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r ",
    "one",
    "ÀB\u00a0Cd\u2003e \x00 😀",
    "a\n\nb \r\n",
    "\x1c\x85",
]

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ren"],
    "bb": ["sch", "ü", "berg", "ei", "tz"],
    "cc": ["да", "не", "ско", "ви"],
}


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(n_words)
    )


def documents(
    spark: SparkSession,
    texts: list[str | None],
    lang: str | None = "aa",
    source: str = "web",
) -> DataFrame:
    """Build a documents DataFrame, using each text's index as its doc_id."""
    return spark.createDataFrame(
        [
            (i, text, lang, source, text and len(text) or 0)
            for i, text in enumerate(texts)
        ],
        DOCUMENT_SCHEMA,
    )


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal columns, plus one whose name needs quoting."""
    return df.withColumns({name: F.lit("clash") for name in (*names, "odd.name")})


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return words((text or "").encode().lower().decode())
