"""Streaming jobs for the feed of new and corrected readings."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.measures import PM25
from hazeline.operators import trends, updates
from hazeline.sources.folders import read_table_stream
from hazeline.sources.keyed_table import KeyedTable
from hazeline.sources.outputs import OutputFolder
from hazeline.sources.tables import READING_KEY
from hazeline.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    for_each_batch,
    run,
    upsert_changes,
)

_CITY_DAY_KEY = ["city", "obs_date"]


def stream_current_readings(
    spark: SparkSession,
    feed_dir: str,
    registry: DataFrame,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the most recently issued reading per station-day, and quarantine updates without a valid station-day."""
    output = OutputFolder(spark, out_dir)
    update_stream = _read_update_stream(spark, feed_dir, pace)
    latest_stream = updates.get_latest_updates(update_stream)
    readings_table = KeyedTable(
        output.root / "current_readings", latest_stream.schema, READING_KEY
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_changes(readings_table, updates.registered(batch_df, registry), batch_id)

    def quarantine_rejected_updates(batch_df: DataFrame, batch_id: int) -> None:
        output.append_batch(
            "rejected_updates",
            updates.get_rejected_updates(batch_df, registry),
            batch_id,
        )

    run(
        output,
        pace,
        current=for_each_batch(latest_stream, upsert_batch),
        rejected=for_each_batch(update_stream, quarantine_rejected_updates),
    )
    return readings_table.read()


def stream_daily_trends(
    spark: SparkSession,
    feed_dir: str,
    registry: DataFrame,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily PM2.5 aggregates per city. A correction retracts the value it replaces.

    Each micro-batch recomputes the affected city-days and the trailing means whose windows include them.
    """
    output = OutputFolder(spark, out_dir)
    latest_stream = updates.get_latest_updates(
        _read_update_stream(spark, feed_dir, pace), [PM25]
    )
    readings_table = KeyedTable(
        output.root / "current_pm25",
        updates.registered(latest_stream, registry).schema,
        READING_KEY,
    )
    daily_df = trends.daily_pm25(readings_table.read())
    trends_table = KeyedTable(
        output.root / "daily_trends",
        trends.compute_trend_updates(daily_df, daily_df).schema,
        _CITY_DAY_KEY,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes_df = upsert_changes(
            readings_table, updates.registered(batch_df, registry), batch_id
        )
        recomputed_df = trends.daily_pm25(
            readings_table.read(matching=changes_df.select(*_CITY_DAY_KEY).distinct())
        )
        existing_df = trends_table.read(
            before=batch_id, matching=trends.get_required_trend_days(changes_df)
        )
        trends_table.upsert(
            trends.compute_trend_updates(existing_df, recomputed_df), batch_id
        )

    run(output, pace, daily_trends=for_each_batch(latest_stream, process_batch))
    return trends_table.read()


def stream_plausibility_alerts(
    spark: SparkSession,
    feed_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append one alert per implausible value, deduplicating redelivered messages."""
    output = OutputFolder(spark, out_dir)
    alert_stream = updates.build_plausibility_alerts(
        _read_update_stream(spark, feed_dir, pace)
    )
    path = output.table_path("alerts")
    run(
        output,
        pace,
        alerts=alert_stream.writeStream.format("parquet").option("path", path),
    )
    return spark.read.schema(alert_stream.schema).parquet(path)


def _read_update_stream(
    spark: SparkSession, feed_dir: str, pace: TriggerConfig
) -> DataFrame:
    return read_table_stream(spark, feed_dir, "reading_updates", pace.files_per_batch)
