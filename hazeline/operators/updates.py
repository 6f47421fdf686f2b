"""New and corrected readings from the station feed.

Each message is a full record, not a partial update. The latest issued message for a station-day
takes precedence, so out-of-order and duplicate deliveries don't affect the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.columns import explode_labelled_rows
from hazeline.functions.numbers import rounded
from hazeline.measures import MEASURES, PLAUSIBLE_BOUNDS, PM25
from hazeline.operators.before_after import (
    EVENT_COLUMNS,
    join_before_after_events,
    mean_change,
)
from hazeline.operators.joins import broadcast_if_small
from hazeline.operators.keys import checksum
from hazeline.sources.tables import READING_KEY

FEED_SOURCE = "reading_updates"


def get_latest_updates(
    updates: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return the latest update for each station and date. Also supports streaming DataFrames."""
    message = F.struct("update_id", "issued_at", *measures)
    return (
        updates.dropna(subset=list(READING_KEY))
        .groupBy(*READING_KEY)
        .agg(F.max_by(message, F.struct("issued_at", "update_id")).alias("latest"))
        .select(*READING_KEY, "latest.*")
    )


def registered(updates: DataFrame, registry: DataFrame) -> DataFrame:
    """Filter updates to registered stations and add their `city`."""
    return updates.join(registry.select("station_id", "city"), "station_id")


def get_rejected_updates(updates: DataFrame, registry: DataFrame) -> DataFrame:
    """Return updates with a null key or an unknown station, along with the rejection `reason`."""
    reason = F.expr("""CASE WHEN station_id IS NULL THEN 'null_station'
                WHEN is_unknown THEN 'unknown_station'
                WHEN obs_date IS NULL THEN 'null_date' END""")
    # Look up distinct station ids to avoid shuffling the feed, where a high-volume station would cause skew.
    unknown_stations = (
        updates.select("station_id")
        .distinct()
        .join(registry, "station_id", "left_anti")
    )
    return (
        updates.join(
            broadcast_if_small(unknown_stations.selectExpr("*", "true AS is_unknown")),
            "station_id",
            "left",
        )
        .select(*updates.columns, reason.alias("reason"))
        .filter("reason IS NOT NULL")
        .hint("rebalance")
    )


def with_update_metadata(readings: DataFrame) -> DataFrame:
    """Add the metadata columns that track which update, if any, last modified each stored reading."""
    return readings.selectExpr(
        *READING_KEY,
        "city",
        *MEASURES,
        "'kept' AS origin",
        "file_year",
        "source_file",
        "timestamp(NULL) AS issued_at",
        "bigint(NULL) AS update_id",
    )


def get_reading_upserts(target: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Return the rows to upsert into a `with_update_metadata` table to apply `latest_updates`.

    Rows that already hold the same or a later update are skipped, so the upsert is idempotent.
    """
    existing = target.select(
        *READING_KEY,
        F.struct("city", "file_year", "issued_at", "update_id").alias("old"),
    )
    return (
        latest_updates.join(existing, list(READING_KEY), "left")
        .filter(
            "old.update_id IS NULL OR (issued_at, update_id) > (old.issued_at, old.update_id)"
        )
        .selectExpr(
            *READING_KEY,
            "coalesce(old.city, city) AS city",
            *MEASURES,
            "if(old IS NULL, 'inserted', 'updated') AS origin",
            "coalesce(old.file_year, year(obs_date)) AS file_year",
            f"'{FEED_SOURCE}' AS source_file",
            "issued_at",
            "update_id",
        )
    )


def filter_newer_updates(
    applied_updates: DataFrame, latest_updates: DataFrame
) -> DataFrame:
    """Filter `latest_updates` to rows that are new or supersede their match in `applied_updates`."""
    existing = applied_updates.select(
        *READING_KEY, F.struct("issued_at", "update_id").alias("old")
    )
    return (
        latest_updates.join(existing, list(READING_KEY), "left")
        .filter("old IS NULL OR (issued_at, update_id) > old")
        .drop("old")
    )


def apply_pm25_updates(readings: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Apply `latest_updates` to the PM2.5 column, keeping the previous value as `old_value`."""
    existing = readings.selectExpr(
        *READING_KEY, "city AS old_city", f"{PM25} AS old_value"
    )
    return existing.join(latest_updates, list(READING_KEY), "full").selectExpr(
        *READING_KEY,
        "coalesce(old_city, city) AS city",
        "update_id",
        "old_value",
        f"if(update_id IS NULL, old_value, {PM25}) AS {PM25}",
    )


def compute_input_checksums(
    readings: DataFrame, latest_updates: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute a per-station checksum of all `before_after` inputs: readings, updates and events."""

    def checksum_by_key(df: DataFrame, keys: list[str], *columns: str) -> DataFrame:
        return df.groupBy(*keys).agg(checksum([*keys, *columns]).alias("part"))

    event_checksums = checksum_by_key(
        events, ["city"], *EVENT_COLUMNS, "effective_date"
    ).withColumnRenamed("part", "of_events")
    station_checksums = checksum_by_key(
        readings, ["city", "station_id"], "obs_date", PM25
    ).union(
        checksum_by_key(
            latest_updates, ["city", "station_id"], "obs_date", PM25, "update_id"
        )
    )
    partial_checksums = station_checksums.join(event_checksums, "city", "left")
    return partial_checksums.groupBy("station_id").agg(
        checksum(["part", "of_events"]).alias("inputs")
    )


def find_affected_comparisons(
    readings: DataFrame, latest_updates: DataFrame, events: DataFrame
) -> DataFrame:
    """Find event-station pairs affected by `latest_updates`, with `n_updated_days` and the pre-update `old_delta`."""
    affected_readings = readings.join(
        latest_updates.select("station_id").distinct(), "station_id"
    )
    return (
        join_before_after_events(
            apply_pm25_updates(affected_readings, latest_updates), events
        )
        .groupBy("city", "event_id", "station_id")
        .agg(
            F.count("update_id").alias("n_updated_days"),
            rounded(mean_change("old_value"), 1).alias("old_delta"),
        )
        .filter("n_updated_days > 0")
    )


def build_plausibility_alerts(updates: DataFrame) -> DataFrame:
    """Return one alert per update and out-of-range measure, deduplicating repeated deliveries.

    When streaming, state is kept only for updates that raised an alert.
    """
    out_of_range_values = {
        m: [F.expr(f"if({PLAUSIBLE_BOUNDS[m].excludes(m)}, {m}, NULL)")]
        for m in MEASURES
    }
    return (
        updates.select(
            "*", explode_labelled_rows(["measure", "reading"], out_of_range_values)
        )
        .filter("reading IS NOT NULL")
        .select("update_id", "measure", *READING_KEY, "issued_at", "reading")
        .dropDuplicates(["update_id", "measure"])
    )
