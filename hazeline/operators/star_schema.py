"""The dashboard's star schema: two fact tables and four dimensions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.calendar import period_label
from hazeline.measures import MEASURES
from hazeline.operators.dimensions import (
    date_hierarchy,
    season_columns,
    build_station_dimension,
)
from hazeline.operators.joins import union_all
from hazeline.operators.keys import with_match
from hazeline.operators.stage_log import transition_label
from hazeline.operators.state import DAY_COUNTERS, daily_state
from hazeline.operators.windows import event_panel
from hazeline.study import DEFAULT_STUDY, Study

# Foreign keys, as {table: {referenced dimension: {dimension key column: foreign key column}}}.
RELATIONSHIPS = {
    "dim_event": {"dim_date": {"city": "city", "obs_date": "effective_date"}},
    "fact_station_day": {
        "dim_station": {"station_id": "station_id"},
        "dim_date": {"city": "city", "obs_date": "obs_date"},
    },
    "fact_event_window": {
        "dim_station": {"station_id": "station_id"},
        "dim_date": {"city": "city", "obs_date": "calendar_date"},
    },
}


def star_schema(
    readings: DataFrame,
    events: DataFrame,
    registry: DataFrame,
    stage_names: DataFrame,
    study: Study = DEFAULT_STUDY,
) -> dict[str, DataFrame]:
    """Build the six tables, keyed by name. Fact tables contain only keys and measures."""
    return {
        "fact_event_window": event_panel(readings, events, study).select(
            "event_id",
            "station_id",
            "city",
            "calendar_date",
            "rel_day",
            period_label("rel_day").alias("period"),
            *MEASURES,
        ),
        "fact_station_day": readings.select(
            "station_id", "city", "obs_date", *MEASURES
        ),
        "dim_date": daily_state(registry, events, study).select(
            "city",
            "obs_date",
            *date_hierarchy(),
            *season_columns(F.col("season")),
            "stage",
            "active_event_id",
            *DAY_COUNTERS,
        ),
        "dim_event": events.select(
            "event_id",
            "city",
            "effective_date",
            "order_date",
            "season",
            "action_type",
            "stage_from",
            "stage_to",
            "event_direction",
            transition_label().alias("transition"),
            "official_order_title",
        ),
        "dim_station": build_station_dimension(registry).drop(
            "operating_agency", "selected", "selection_reason"
        ),
        "dim_stage": stage_names.select("stage", "stage_label"),
    }


def check_referential_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's total rows and orphan rows (those with at least one unmatched foreign key)."""
    return union_all(_count_orphans(table_name, tables) for table_name in tables)


def _count_orphans(table_name: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    df, is_orphan = tables[table_name], F.lit(False)
    for dimension, key_mapping in RELATIONSHIPS.get(table_name, {}).items():
        dimension_df = tables[dimension].withColumnsRenamed(key_mapping)
        # Use a sort-merge join: dim_date compresses so well that its file size could trigger a huge broadcast.
        dimension_df = (
            dimension_df.hint("merge") if dimension == "dim_date" else dimension_df
        )
        df = with_match(df, dimension_df, list(key_mapping.values()), dimension)
        is_orphan |= F.isnull(dimension)
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("n_rows"),
        F.count_if(is_orphan).alias("n_orphans"),
    )
