"""Integrity checks for the derived tables. Each check is read-only and returns its results as rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions import calendar
from hazeline.functions.columns import explode_labelled_rows
from hazeline.functions.numbers import null_count
from hazeline.functions.text import STAGES, is_blank
from hazeline.measures import PM25
from hazeline.operators.joins import union_all
from hazeline.operators.keys import repeated_station_days, with_match
from hazeline.operators.totals import distinct_stations, station_counts
from hazeline.operators.windows import HALF_WIDTH
from hazeline.study import DEFAULT_STUDY, Study


def check_state_against_events(
    state: DataFrame, events: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Check that the stage equals `stage_to` on each event day and `stage_from` on the day before.

    An event outside the study period fails the first check; a preceding day outside it is skipped.
    """
    checks = explode_labelled_rows(
        ["check_name", "check_date", "expected"],
        {
            "event_day": ["effective_date", "stage_to"],
            "day_before": [F.date_sub("effective_date", 1), "stage_from"],
        },
    )
    observed = state.selectExpr("city", "obs_date AS check_date", "stage AS observed")
    return (
        events.select("city", "event_id", checks)
        .filter(
            F.expr("check_name = 'event_day'") | calendar.in_study("check_date", study)
        )
        .join(observed.hint("merge"), ["city", "check_date"], "left")
        .select("city", "event_id", "check_name", "check_date", "expected", "observed")
        .withColumn("passed", F.equal_null("observed", "expected"))
    )


def check_state_calendar(
    state: DataFrame, order_column: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Check that each city has every date once, in `order_column` order, with stage changes only on event days."""
    date_window = Window.partitionBy("city").orderBy("obs_date", order_column)
    previous = F.lag(F.struct("obs_date", "season", "stage", order_column)).over(
        date_window
    )
    is_new_study_day = F.expr("NOT obs_date <=> previous.obs_date") & calendar.in_study(
        "obs_date", study
    )
    violation_counts = {
        "repeated_dates": F.expr("count_if(obs_date = previous.obs_date)"),
        "missing_dates": study.n_days - F.count_if(is_new_study_day),
        "unordered_dates": F.expr(
            f"count_if({order_column} < previous.{order_column})"
        ),
        "change_without_event": F.expr(
            "count_if(season = previous.season AND stage != previous.stage AND is_event_day = 0)"
        ),
    }
    by_city = state.withColumn("previous", previous).groupBy("city")
    return _unpivot_violations(
        by_city.agg(*(count.alias(name) for name, count in violation_counts.items()))
    )


def check_merged(
    merged: DataFrame,
    registry: DataFrame,
    events: DataFrame,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Run eight checks per city to verify that the merged table is a complete panel with a stage on every row."""
    duplicate_counts = (
        repeated_station_days(merged, "city")
        .groupBy("city")
        .agg(F.sum("n_rows").alias("n_repeated"))
    )
    stations = merged.groupBy("city", "station_id").agg(
        F.count("*").alias("n"), null_count("stage").alias("n_unstaged")
    )
    station_metrics = (
        with_match(stations, registry, ["station_id"], "registered")
        .groupBy("city")
        .agg(
            F.sum("n").alias("row_count"),
            F.count("station_id").alias("station_count"),
            F.sum("n_unstaged").alias("null_stage"),
            F.expr("sum(if(registered, n_unstaged, n))").alias("null_critical"),
        )
    )
    date_metrics = (
        merged.groupBy("city", "obs_date")
        .agg(
            null_count("season").alias("n_off_season"),
            null_count("stage").alias("n_unstaged"),
        )
        .join(_first_event_dates(events), "city", "left")
        .groupBy("city")
        .agg(
            F.sum("n_off_season").alias("off_season_rows"),
            (study.n_days - F.count_if(calendar.in_study("obs_date", study))).alias(
                "missing_dates"
            ),
            F.expr("sum(if(obs_date < first_event, n_unstaged, 0))").alias(
                "early_unstaged"
            ),
        )
    )
    return _compare_expected_counts(
        _with_registry_size(
            station_metrics.join(date_metrics, "city").join(
                duplicate_counts, "city", "left"
            ),
            registry,
        ),
        {
            "row_count": (f"{study.n_days} * n_registered", "row_count"),
            "station_count": ("n_registered", "station_count"),
            "off_season_rows": (
                f"{study.n_off_season_days} * n_registered",
                "off_season_rows",
            ),
            "duplicate_keys": ("0", "n_repeated"),
            "null_stage": ("0", "null_stage"),
            "null_critical": ("0", "null_critical"),
            "missing_dates": ("0", "missing_dates"),
            "null_stage_before_first_event": ("0", "early_unstaged"),
        },
    )


def panel_invariants(
    readings: DataFrame,
    registry: DataFrame,
    events: DataFrame,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Check that each city's panel is balanced and consistent with the registry, study and events."""
    violation_conditions = {
        "year_mismatch": F.expr("file_year != year(obs_date)"),
        "date_out_of_range": ~calendar.in_study("obs_date", study),
        "blank_source": F.expr(is_blank("source_file")),
    }
    stations = readings.groupBy("city", "station_id").agg(
        F.count("*").alias("n"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in violation_conditions.items()
        ),
    )
    registered = registry.selectExpr("city", "station_id", "true AS registered")
    station_metrics = (
        stations.join(registered, ["city", "station_id"], "full")
        .groupBy("city")
        .agg(
            F.expr(f"count_if(n != {study.n_days})").alias("station_unbalanced"),
            null_count("registered").alias("unknown_station"),
            null_count("n").alias("station_without_rows"),
            *(F.sum(name).alias(name) for name in violation_conditions),
        )
    )
    event_days = events.filter(calendar.in_study("effective_date", study)).selectExpr(
        "city", "effective_date AS obs_date", "0 AS n", "true AS has_event"
    )
    daily_counts = (
        readings.selectExpr("city", "obs_date", "1 AS n", "false AS has_event")
        .unionByName(event_days)
        .groupBy("city", "obs_date")
        .agg(F.sum("n").alias("n"), F.bool_or("has_event").alias("has_event"))
    )
    date_metrics = (
        _with_registry_size(daily_counts, registry)
        .groupBy("city")
        .agg(
            F.expr("count_if(n > 0 AND n != n_registered)").alias("date_unbalanced"),
            F.expr("count_if(has_event AND n != n_registered)").alias(
                "event_date_unbalanced"
            ),
            F.expr("sum(n) > 0").alias("has_rows"),
        )
    )
    return _unpivot_violations(
        station_metrics.join(date_metrics.filter("has_rows").drop("has_rows"), "city")
    )


def check_state_invariants(
    merged: DataFrame, events: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Check that the merged table's state columns are well formed within the study period."""
    violation_conditions = {
        "stage_out_of_range": f"(stage IN {STAGES}) IS NOT TRUE",
        "bad_event_flag": "(is_event_day IN (0, 1)) IS NOT TRUE",
        "malformed_season": "season IS NOT NULL AND season_year IS NULL",
        "staged_before_first_event": "stage != 0 AND (obs_date >= first_event) IS NOT TRUE",
    }
    return _unpivot_violations(
        merged.filter(calendar.in_study("obs_date", study))
        .groupBy("city", "obs_date", "season", "stage", "is_event_day")
        .count()
        .withColumn("season_year", calendar.parse_season_year("season"))
        .join(_first_event_dates(events), "city", "left")
        .groupBy("city")
        .agg(
            *(
                F.expr(f"sum(if({condition}, count, 0))").alias(name)
                for name, condition in violation_conditions.items()
            )
        )
    )


def check_event_panel(
    panel: DataFrame,
    readings: DataFrame,
    events: DataFrame,
    half_width: int = HALF_WIDTH,
) -> DataFrame:
    """Check that each city's panel has exactly one row per event, station and offset, and no extra rows.

    Only the city's own events and stations count towards completeness, so a wrong ID can't mask a missing cell.
    """
    n_offsets = 2 * half_width + 1
    anchor_date = F.date_sub("calendar_date", F.col("rel_day"))
    windows = panel.groupBy("city", "event_id", "station_id").agg(
        F.count("*").alias("n_rows"),
        F.expr(f"count_if(abs(rel_day) > {half_width})").alias("n_stray"),
        F.collect_set("rel_day").alias("offsets"),
        F.when(F.min(anchor_date) == F.max(anchor_date), F.min(anchor_date)).alias(
            "anchor"
        ),
    )
    windows_with_dates = windows.join(
        events.select("city", "event_id", "effective_date"),
        ["city", "event_id"],
        "left",
    )
    count_exprs = {
        "n_rows": "n_rows",
        "n_stray": "n_stray",
        "n_surplus": "n_rows - size(offsets)",
        "n_unknown_event": "nvl2(effective_date, 0, n_rows)",
        "n_unknown_station": "if(in_city, 0, n_rows)",
        "n_misdated": "int(effective_date IS NOT NULL AND NOT anchor <=> effective_date)",
    }
    has_offset_template = (
        "in_city AND effective_date IS NOT NULL AND array_contains(offsets, {})"
    )
    stations_per_offset = F.array(
        *(
            F.count_if(F.expr(has_offset_template.format(offset)))
            for offset in range(-half_width, half_width + 1)
        )
    )
    event_metrics = (
        with_match(
            windows_with_dates,
            distinct_stations(readings),
            ["city", "station_id"],
            "in_city",
        )
        .groupBy("city", "event_id")
        .agg(
            *(F.sum(F.expr(expr)).alias(name) for name, expr in count_exprs.items()),
            stations_per_offset.alias("present"),
        )
    )
    event_counts = events.groupBy("city").agg(F.count("*").alias("n_events"))
    city_metrics = (
        event_metrics.join(
            event_counts.join(station_counts(readings), "city"), "city", "full"
        )
        .groupBy("city", "n_events", "n_stations")
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            F.expr("count_if(array_min(present) > 0)").alias("n_whole"),
            F.expr(
                "sum(array_size(filter(present, n -> n > 0 AND n < n_stations)))"
            ).alias("n_short_days"),
            F.expr(
                "coalesce(sum(aggregate(present, 0L, (total, n) -> total + n)), 0)"
            ).alias("n_filled"),
        )
    )
    expected_cells_expr = f"n_events * n_stations * {n_offsets}"
    return _compare_expected_counts(
        city_metrics,
        {
            "row_count": (expected_cells_expr, "n_rows"),
            "cells_filled": (expected_cells_expr, "n_filled"),
            "events_with_every_offset": ("n_events", "n_whole"),
            "days_lacking_a_station": ("0", "n_short_days"),
            "duplicate_keys": ("0", "n_surplus"),
            "offsets_out_of_range": ("0", "n_stray"),
            "rows_of_unknown_events": ("0", "n_unknown_event"),
            "rows_of_unknown_stations": ("0", "n_unknown_station"),
            "windows_on_wrong_dates": ("0", "n_misdated"),
        },
    )


def count_missing_pm25_cells(panel: DataFrame) -> DataFrame:
    """Count cells with null PM2.5 per event. City subtotals and the grand total have null rollup keys."""
    return panel.rollup("city", "event_id").agg(
        F.count("*").alias("n_cells"), null_count(PM25).alias("n_without_pm25")
    )


def verdicts(*checks: DataFrame) -> DataFrame:
    """Count how many times each check ran and failed."""
    results = union_all(df.select("check_name", "passed") for df in checks)
    return results.groupBy("check_name").agg(
        F.count("*").alias("n_checked"),
        F.expr("count_if(NOT passed)").alias("n_failed"),
        F.bool_and("passed").alias("passed"),
    )


def _first_event_dates(events: DataFrame) -> DataFrame:
    return events.groupBy("city").agg(F.min("effective_date").alias("first_event"))


def _with_registry_size(df: DataFrame, registry: DataFrame) -> DataFrame:
    registered_counts = registry.groupBy("city").agg(F.count("*").alias("n_registered"))
    return df.join(registered_counts, "city", "left").fillna(0, ["n_registered"])


def _unpivot_violations(violation_counts: DataFrame) -> DataFrame:
    """Unpivot per-check violation counts into one row per city and check."""
    results = violation_counts.unpivot("city", None, "check_name", "violations")
    return results.selectExpr("*", "violations = 0 AS passed")


def _compare_expected_counts(
    city_metrics: DataFrame, checks: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Compare each check's (expected, observed) SQL expressions, returning one row per city and check."""
    counts = {
        name: [F.expr(f"bigint(coalesce({expr}, 0))") for expr in exprs]
        for name, exprs in checks.items()
    }
    results = city_metrics.select(
        "city", explode_labelled_rows(["check_name", "expected", "observed"], counts)
    )
    return results.selectExpr("*", "observed = expected AS passed")
