"""Jobs that ingest a batch of new and corrected readings."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.errors import DataError
from hazeline.execution import checkpoint, run_concurrently
from hazeline.measures import PM25
from hazeline.operators import keys, updates
from hazeline.operators.before_after import before_after
from hazeline.operators.joins import broadcast_if_small
from hazeline.operators.windows import HALF_WIDTH, filter_to_window_ranges
from hazeline.sources.keyed_table import KeyedTable
from hazeline.sources.outputs import OutputFolder
from hazeline.sources.tables import READING_KEY, Tables

COMPARISON_KEY = ("city", "event_id", "station_id")


def key_violations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    max_rows: int | None = None,
) -> DataFrame:
    """Count and write the incoming rows that would violate a key constraint if appended to the stored table.

    After writing, raises `DataError` if the batch exceeds `max_rows`, or if `strict` is set and there are violations.
    """
    tables = Tables(spark, data_dir)
    batch = tables.read("reading_updates")
    key_checks = checkpoint(keys.batch_keys(batch, tables.registry, tables.readings))
    invalid_rows = OutputFolder(spark, out_dir).write_table(
        "offending_rows", keys.offending_rows(batch, key_checks)
    )
    if max_rows is not None and (n_rows := batch.count()) > max_rows:
        raise DataError(
            f"the batch has {n_rows} rows, more than the limit of {max_rows}"
        )
    if strict and (n_invalid := invalid_rows.count()):
        raise DataError(f"{n_invalid} rows of the batch break a key rule")
    return keys.key_violations(key_checks)


def upsert_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the update feed into a working copy of the readings, and return that table.

    The first run creates the copy. Subsequent runs write only the changed rows.
    """
    tables = Tables(spark, data_dir)
    out = OutputFolder(spark, out_dir)
    feed = tables.read("reading_updates")
    base_readings = updates.with_update_metadata(tables.readings)
    table = KeyedTable(out.root / "station_days", base_readings.schema, READING_KEY)
    latest_updates, *_ = run_concurrently(
        spark,
        lambda: checkpoint(
            updates.registered(updates.get_latest_updates(feed), tables.registry)
        ),
        lambda: table.create(base_readings),
        lambda: out.write_table(
            "rejected_updates", updates.get_rejected_updates(feed, tables.registry)
        ),
    )
    stored = table.read(matching=latest_updates.select(*READING_KEY))
    table.upsert(
        updates.get_reading_upserts(stored, latest_updates), table.next_version()
    )
    return table.read().drop("file_year", "source_file", "issued_at", "update_id")


def refresh_before_after(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the before/after table to match a full rebuild, and return the rows affected by updates.

    Applied updates are persisted, so the feed only needs to contain new messages. A station is recomputed and
    written only if its readings, updates or events have changed since its stored rows were computed.
    """
    tables = Tables(spark, data_dir)
    out = OutputFolder(spark, out_dir)
    incoming = checkpoint(
        updates.get_latest_updates(tables.read("reading_updates"), [PM25])
    )
    applied = KeyedTable(out.root / "applied_updates", incoming.schema, READING_KEY)
    applied.upsert(
        updates.filter_newer_updates(
            applied.read(matching=incoming.select(*READING_KEY)), incoming
        ),
        applied.next_version(),
    )

    corrections = updates.registered(applied.read(), tables.registry)
    input_checksums = updates.compute_input_checksums(
        tables.readings, corrections, tables.events
    )
    readings, latest_updates = (
        filter_to_window_ranges(df, tables.events, HALF_WIDTH)
        for df in (tables.readings, corrections)
    )
    stored = _update_comparisons(
        out, input_checksums, readings, latest_updates, tables.events
    )
    refreshed = updates.find_affected_comparisons(
        readings, latest_updates, tables.events
    ).join(stored, list(COMPARISON_KEY))
    return refreshed.selectExpr(
        *COMPARISON_KEY, "n_updated_days", "old_delta", "pm25_delta AS new_delta"
    )


def _update_comparisons(
    out: OutputFolder,
    inputs: DataFrame,
    readings: DataFrame,
    current: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Recompute the comparisons of stations whose inputs changed, and return the stored table.

    Each row includes its station's input checksum, so results and checksums are updated atomically.
    """
    all_comparisons = before_after(
        updates.apply_pm25_updates(readings, current), events
    ).join(inputs, "station_id")
    table = KeyedTable(
        out.root / "before_after", all_comparisons.schema, COMPARISON_KEY
    )
    if table.next_version() == 0:
        table.create(all_comparisons)
        return table.read()

    stored = table.read()
    checksums = inputs.join(
        stored.selectExpr("station_id", "inputs AS stored_inputs").distinct(),
        "station_id",
        "full",
    )
    stale_stations = broadcast_if_small(
        checksums.filter("NOT inputs <=> stored_inputs").drop("stored_inputs")
    )
    readings, current, stored = (
        df.join(stale_stations, "station_id", "left_semi")
        for df in (readings, current, stored)
    )
    recomputed = checkpoint(
        before_after(updates.apply_pm25_updates(readings, current), events).join(
            stale_stations, "station_id"
        )
    )
    table.upsert(recomputed, table.next_version(), deleting=stored)
    return table.read()
