"""Reports derived from the event log alone: stage durations, labels, timelines and overlapping events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.operators.state import city_calendar, with_stage
from hazeline.operators.windows import HALF_WIDTH, get_event_dates
from hazeline.study import DEFAULT_STUDY, Study


def transition_label() -> Column:
    """Format an event's stage transition, such as `Stage 1 -> Stage 2`."""
    return F.expr("concat('Stage ', stage_from, ' -> Stage ', stage_to)")


def season_end(study: Study) -> Column:
    """Return the end date of an event's declared season, capped at the study end; null for non-study seasons."""
    end_date = F.lit(None).cast("date")
    for season in study.seasons:
        end_date = F.when(
            F.col("season") == season.label, min(season.last_day, study.last_day)
        ).otherwise(end_date)
    return end_date


def stage_spells(events: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Compute the duration in days of each event's stage.

    A season's final stage lasts until the end of the season or the study, whichever comes first.
    """
    day_keys = ["city", "season", "effective_date"]
    season_window = Window.partitionBy("city", "season").orderBy("effective_date")
    event_dates = (
        events.groupBy(*day_keys)
        .agg(F.max(F.struct("row_no", "event_id")).alias("last_of_day"))
        .withColumn("next_date", F.lead("effective_date").over(season_window))
    )
    next_event_date = F.expr(
        "if(event_id = last_of_day.event_id, next_date, effective_date)"
    )
    return events.join(event_dates, day_keys).select(
        "city",
        "event_id",
        "season",
        "effective_date",
        "stage_from",
        "stage_to",
        "event_direction",
        next_event_date.alias("next_event_date"),
        F.datediff(
            F.coalesce(next_event_date, season_end(study)), "effective_date"
        ).alias("days_stage_active"),
    )


def event_cards(events: DataFrame, stage_names: DataFrame) -> DataFrame:
    """Return each event with its transition label and the names of both stages."""
    stage_labels = stage_names.groupBy("stage").agg(F.min("stage_label").alias("label"))
    # Use a map lookup: a join on so few distinct keys would limit parallelism to one task per stage.
    label_map = stage_labels.agg(
        F.map_from_entries(F.collect_list(F.struct("stage", "label")))
    ).scalar()
    return events.withColumn("labels", label_map).select(
        "city",
        "event_id",
        "effective_date",
        "action_type",
        transition_label().alias("transition"),
        F.try_element_at("labels", "stage_from").alias("from_label"),
        F.try_element_at("labels", "stage_to").alias("to_label"),
        "official_order_title",
    )


def stage_timeline(
    cities: DataFrame, events: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each city's stage on every study day, with `markers` listing that day's events."""
    label = F.concat("event_id", F.lit(": "), transition_label()).alias("label")
    sorted_events = F.sort_array(F.collect_list(F.struct("row_no", label)))
    markers = events.groupBy("city", F.col("effective_date").alias("obs_date")).agg(
        F.array_join(sorted_events["label"], "; ").alias("markers")
    )
    return with_stage(city_calendar(cities, study), events).join(
        markers, ["city", "obs_date"], "left"
    )


def event_spacing(events: DataFrame) -> DataFrame:
    """Return event dates with `nearest_days` to another event: 0 for same-day events, null if there is no other."""
    gaps = (
        "datediff(effective_date, previous_date), datediff(next_date, effective_date)"
    )
    return get_event_dates(events).selectExpr(
        "city",
        "effective_date",
        "n_events",
        f"if(n_events > 1, 0, least({gaps})) AS nearest_days",
    )


def overlapping_events(events: DataFrame, half_width: int = HALF_WIDTH) -> DataFrame:
    """Flag events whose window overlaps another event's window or contains another event."""
    overlap_window = (
        Window.partitionBy("city")
        .orderBy(F.unix_date("effective_date"))
        .rangeBetween(-2 * half_width, 2 * half_width)
    )
    event_dates = event_spacing(events).withColumn(
        "n_overlapping", F.sum("n_events").over(overlap_window) - 1
    )
    return events.join(event_dates, ["city", "effective_date"]).selectExpr(
        "city",
        "event_id",
        "effective_date",
        "nearest_days",
        "n_overlapping",
        "n_overlapping > 0 AS windows_overlap",
        f"(nearest_days <= {half_width}) IS TRUE AS neighbour_inside",
    )


def season_status(events: DataFrame) -> DataFrame:
    """Compute the latest stage, peak stage and chain break count per city and declared season.

    A chain break is an event whose `stage_from` differs from the previous event's `stage_to`.
    Continuity is checked within each day and then across days, so no task sorts a whole log.
    """
    day_keys = ["city", "season", "effective_date"]
    day_window = Window.partitionBy(*day_keys).orderBy("row_no", "event_id")
    season_window = Window.partitionBy("city", "season").orderBy("effective_date")
    event_struct = F.struct(
        "effective_date", "row_no", "event_id", "stage_from", "stage_to"
    )
    daily_summary = (
        events.withColumn("previous_stage", F.lag("stage_to").over(day_window))
        .groupBy(*day_keys)
        .agg(
            F.count("*").alias("n_events"),
            F.min(event_struct).alias("opening"),
            F.max(event_struct).alias("closing"),
            F.max("stage_to").alias("peak_stage"),
            F.expr("count_if(stage_from != previous_stage)").alias("n_breaks"),
        )
        .withColumn(
            "previous_stage", F.lag("closing.stage_to", default=0).over(season_window)
        )
    )
    latest_event = F.max("closing")
    return daily_summary.groupBy("city", "season").agg(
        F.sum("n_events").alias("n_events"),
        latest_event["stage_to"].alias("current_stage"),
        latest_event["event_id"].alias("last_event_id"),
        latest_event["effective_date"].alias("last_change"),
        F.max("peak_stage").alias("peak_stage"),
        F.expr("sum(n_breaks + int(opening.stage_from != previous_stage))").alias(
            "n_chain_breaks"
        ),
    )
