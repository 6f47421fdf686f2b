"""Streaming job for typed log entries."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.operators.stage_log import season_status
from hazeline.sources.folders import read_table_stream
from hazeline.sources.keyed_table import KeyedTable
from hazeline.sources.outputs import OutputFolder
from hazeline.sources.tables import filter_verified
from hazeline.streaming.runner import AVAILABLE_NOW, TriggerConfig, for_each_batch, run

_SEASON_KEY = ["city", "season"]


def stream_stage_state(
    spark: SparkSession,
    feed_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the current stage per city and season from entries that may arrive out of order.

    A late entry can belong in the middle of the event sequence, so all events are stored and each
    season affected by a micro-batch is recomputed.
    """
    output = OutputFolder(spark, out_dir)
    event_stream = filter_verified(
        read_table_stream(spark, feed_dir, "stage_events", pace.files_per_batch)
    ).select(
        *_SEASON_KEY, "event_id", "effective_date", "row_no", "stage_from", "stage_to"
    )
    events_table = KeyedTable(
        output.root / "verified_events", event_stream.schema, [*_SEASON_KEY, "event_id"]
    )
    stages_table = KeyedTable(
        output.root / "current_stages",
        season_status(events_table.read()).schema,
        _SEASON_KEY,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_table.upsert(batch_df.dropDuplicates(events_table.key), batch_id)
        affected_seasons_df = (
            events_table.change(batch_id).select(*_SEASON_KEY).distinct()
        )
        stages_table.upsert(
            season_status(events_table.read(matching=affected_seasons_df)), batch_id
        )

    run(output, pace, stage_state=for_each_batch(event_stream, process_batch))
    return stages_table.read()
