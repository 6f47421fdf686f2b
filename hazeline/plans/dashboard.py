"""Precomputed datasets for the dashboard, so that it only needs to perform lookups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.text import is_true
from hazeline.operators import dashboard, dimensions
from hazeline.operators.drillthrough import event_pages
from hazeline.operators.slicers import Slicers, sliced_visuals
from hazeline.operators.windows import event_panel
from hazeline.sources.tables import Tables

# The dashboard's default view: escalations in the first winter, at the higher stages.
DEFAULT_SLICERS = Slicers(
    roles=("inner ring", "outer ring", "riverside"),
    seasons=("2022-23",),
    stages=(2, 3, 4),
    directions=("activation", "escalation"),
    actions=("escalate",),
)


def enriched_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every reading with station, calendar and stage columns for filtering."""
    tables = Tables(spark, data_dir)
    return dimensions.enriched_panel(
        tables.readings, tables.registry, tables.events, tables.study
    )


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a contiguous date dimension covering the years that have readings."""
    return dimensions.build_date_dimension(Tables(spark, data_dir).readings)


def reading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct reading dates with their date parts and study season."""
    tables = Tables(spark, data_dir)
    return dimensions.build_reading_calendar(tables.readings, tables.study)


def dashboard_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPI cards for every selectable city, season and year."""
    tables = Tables(spark, data_dir)
    return dashboard.selection_measures(tables.readings, tables.events)


def sliced_dashboard(
    spark: SparkSession, data_dir: str, slicers: Slicers = DEFAULT_SLICERS
) -> DataFrame:
    """Compute each city's KPI cards, daily trend and event averages with the slicers applied.

    An unset slicer applies no filter. Omitting `slicers` returns the dashboard's default view.
    """
    tables = Tables(spark, data_dir)
    return sliced_visuals(
        tables.readings, tables.registry, tables.events, slicers, tables.study
    )


def sliced_station_ranks(
    spark: SparkSession,
    data_dir: str,
    station_ids: Sequence[str] | None = None,
    seasons: Sequence[str] | None = None,
    years: tuple[int, int] | None = None,
) -> DataFrame:
    """Rank the filtered stations by mean PM2.5 across all cities.

    The filters default to the registry's selected stations, the study seasons and the study's last year.
    """
    tables = Tables(spark, data_dir)
    station_filter = (
        F.expr(is_true("selected"))
        if station_ids is None
        else F.col("station_id").isin(*station_ids)
    )
    if seasons is None:
        seasons = [season.label for season in tables.study.seasons]
    if years is None:
        years = (tables.study.last_day.year, tables.study.last_day.year)
    return dashboard.network_ranks(
        dashboard.filter_readings(
            tables.readings, tables.registry.filter(station_filter), seasons, years
        )
    )


def event_window_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pre- and post-event averages by type of stage change and type of station."""
    tables = Tables(spark, data_dir)
    return dashboard.event_window_measures(
        tables.readings, tables.events, tables.registry
    )


def event_drillthrough(
    spark: SparkSession, data_dir: str, event_ids: Sequence[str] | None = None
) -> DataFrame:
    """Build a drillthrough page per event, with its order and the pollution and weather changes around it.

    Defaults to all events. Unknown or unverified IDs produce no page.
    """
    tables = Tables(spark, data_dir)
    return event_pages(
        _get_readings_for_events(tables, event_ids),
        _filter_by_event_ids(tables.events, event_ids),
    )


def event_drillthrough_window(
    spark: SparkSession, data_dir: str, event_ids: Sequence[str] | None = None
) -> DataFrame:
    """Return drillthrough detail for each given event (default: all), one row per station and relative day."""
    tables = Tables(spark, data_dir)
    return _filter_by_event_ids(
        event_panel(
            _get_readings_for_events(tables, event_ids), tables.events, tables.study
        ),
        event_ids,
    )


def selection_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build captions per station and season noting the date range, sparse data and truncated seasons."""
    tables = Tables(spark, data_dir)
    return dashboard.selection_captions(tables.readings, tables.study)


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each city's PM2.5 for drill-down from all time to a single day."""
    return dashboard.calendar_rollup(Tables(spark, data_dir).readings)


def station_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up PM2.5 for drill-down from the whole network to a single station."""
    tables = Tables(spark, data_dir)
    return dashboard.station_rollup(tables.readings, tables.registry)


def _filter_by_event_ids(df: DataFrame, event_ids: Sequence[str] | None) -> DataFrame:
    return (
        df if event_ids is None else df.filter(F.col("event_id").isin(list(event_ids)))
    )


def _get_readings_for_events(
    tables: Tables, event_ids: Sequence[str] | None
) -> DataFrame:
    """Push a city filter down to the readings scan, unless the events span more cities than there are IDs."""
    if event_ids is not None:
        cities = (
            _filter_by_event_ids(tables.events, event_ids)
            .select("city")
            .distinct()
            .take(len(event_ids) + 1)
        )
        if len(cities) <= len(event_ids):
            return tables.readings.filter(
                F.col("city").isin([row.city for row in cities])
            )
    return tables.readings
