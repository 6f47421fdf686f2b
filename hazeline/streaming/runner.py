"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hazeline.sources.keyed_table import KeyedTable
from hazeline.sources.outputs import OutputFolder

_POLL_SECONDS = 5
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class TriggerConfig:
    """The maximum number of files per micro-batch and the trigger interval, such as `"5 minutes"`.

    If `every` is unset, the query processes the available files and stops. `partitions` sets the number of
    state partitions; it defaults to the session's shuffle partitions and is fixed by the first run.
    """

    files_per_batch: int = 10_000
    every: str | None = None
    partitions: int | None = None


AVAILABLE_NOW = TriggerConfig()


def for_each_batch(
    stream: DataFrame, batch_handler: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Return a writer that calls `batch_handler` with each micro-batch's new or updated rows and batch ID."""
    return stream.writeStream.outputMode("update").foreachBatch(batch_handler)


def upsert_changes(
    table: KeyedTable, changes_df: DataFrame, batch_id: int
) -> DataFrame:
    """Upsert the output of a stateful operator and read back the committed rows."""
    if table.has_change(batch_id):
        # A replayed batch must still be computed, or the operator's state would not advance.
        changes_df.write.format("noop").mode("overwrite").save()
    table.upsert(changes_df, batch_id)
    return table.change(batch_id)


def run(
    output: OutputFolder, trigger_config: TriggerConfig, **writers: DataStreamWriter
) -> None:
    """Run the named streaming queries concurrently until all terminate or one fails."""
    active_queries = []
    try:
        for name, writer in writers.items():
            active_queries.append(
                _start_query(
                    output.spark,
                    writer,
                    trigger_config,
                    output.path(f"checkpoints/{name}"),
                )
            )
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    trigger_config: TriggerConfig,
    checkpoint_dir: str,
) -> StreamingQuery:
    """Start a streaming query. It copies the session config on start, so the original can be restored immediately."""
    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_CONF)
    spark.conf.set(
        _SHUFFLE_PARTITIONS_CONF, trigger_config.partitions or original_partitions
    )
    try:
        return writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir)
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_CONF, original_partitions)
