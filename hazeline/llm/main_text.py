"""Extract each page's article using a wrapper (page template) inferred from all pages on its host.

Pages are reduced to text-free outlines. A host's outlines are aligned within slices, and the per-slice wrappers are
then merged. Each page is matched against its host's wrapper to separate the article from the boilerplate.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.execution import checkpoint
from hazeline.llm.articles import main_text
from hazeline.llm.batches import (
    Columns,
    batch_rows,
    map_partitions,
    map_texts,
    iter_records,
    slice_by_text_bytes,
)
from hazeline.llm.frames import join_salted
from hazeline.llm.html_tokens import parse_page
from hazeline.llm.urls import extract_raw_host
from hazeline.llm.wrappers import decode, encode, generalise, outline

# Number of slices per host in each alignment round, decreasing to one.
SLICES = (1024, 1)
BROADCAST_BYTES = 32 << 20


def infer_wrappers(pages: DataFrame, slices: Sequence[int] = SLICES) -> DataFrame:
    """Infer and checkpoint a `wrapper` for each `host` in `pages` (`url`, `html`) from its `n_pages` distinct pages.

    Slice assignment and alignment order are derived from page content, so results are deterministic and large hosts
    are spread across tasks. Rows with a missing host or missing html are ignored.
    """
    if not slices or slices[-1] != 1:
        raise ValueError("the last number of slices must be 1")
    host_pages = pages.select(
        extract_raw_host("url").alias("host"), F.col("html").alias("text")
    )
    outlines = map_texts(
        host_pages.filter("host != '' AND text != ''"),
        _build_outlines,
        "wrapper string",
    )
    wrappers = outlines.distinct().withColumn("slice", F.xxhash64("wrapper"))
    for n_slices in slices:
        sliced_df = wrappers.select(
            "host", F.pmod("slice", n_slices).alias("slice"), "wrapper"
        )
        sorted_df = sliced_df.repartition("host", "slice").sortWithinPartitions(
            *sliced_df.columns
        )
        wrappers = map_partitions(
            sorted_df,
            _align_slices,
            "host string, slice long, wrapper string, n_pages long",
        )
    return checkpoint(wrappers.drop("slice"))


def extract_main_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Extract the article from each row's full `html`. Returns `page_id`, `url`, `text` and `n_chars`.

    The text contains the headline and article blocks in document order, one per line, with entities decoded and
    whitespace collapsed. A line break ends a block. Null or empty html yields empty text. A page without a wrapper,
    such as one with a null url, is processed on its own. Ties on container weight go to the first container.
    Duplicate and null ids are allowed, other columns are ignored, and empty input returns no rows.

    Pages are not shuffled if the wrappers are small enough to broadcast. Otherwise large hosts are salted.
    """
    host_pages = pages.select(
        "page_id",
        "url",
        F.col("html").alias("text"),
        extract_raw_host("url").alias("host"),
    )
    wrapper_bytes = (
        wrappers.agg(F.sum(F.octet_length("wrapper") + F.octet_length("host"))).first()[
            0
        ]
        or 0
    )
    if wrapper_bytes <= BROADCAST_BYTES:
        joined = host_pages.join(F.broadcast(wrappers), "host", "left")
    else:
        joined = join_salted(
            host_pages, wrappers, "host", "n_pages", F.xxhash64("page_id", "url")
        )

    def extract_articles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        cached_decode = lru_cache(maxsize=64)(decode)
        for batch in slice_by_text_bytes(batches):
            pairs = iter_records([batch.select(["text", "wrapper"])])
            texts = [
                main_text(parse_page(page or ""), wrapper and cached_decode(wrapper))
                for page, wrapper in pairs
            ]
            yield {"page_id": batch["page_id"], "url": batch["url"], "text": texts}

    articles = map_partitions(
        joined.drop("host", "n_pages"), extract_articles, host_pages.drop("host").schema
    )
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def _build_outlines(pages: pa.Array) -> Columns:
    return {
        "wrapper": [encode(outline(parse_page(page))) for page in pages.to_pylist()]
    }


def _align_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def iter_slice_wrappers() -> Iterator[dict]:
        for (host, slice_id), rows in groupby(
            iter_records(batches), key=itemgetter(0, 1)
        ):
            wrapper = generalise(decode(encoded) for *_, encoded in rows)
            yield {
                "host": host,
                "slice": slice_id,
                "wrapper": encode(wrapper),
                "n_pages": wrapper.n,
            }

    return batch_rows(iter_slice_wrappers())
