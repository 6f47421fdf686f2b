"""Diff each saved version of an event log against the previous valid version.

The stage operators are keyed by city. This module passes `log_id` as the city key, so that they rebuild
and validate the state of all versions at once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.columns import coalesce_zero
from hazeline.operators.integrity import check_state_against_events
from hazeline.operators.joins import union_all
from hazeline.operators.log_loading import get_verified_events
from hazeline.operators.ordering import with_ranks
from hazeline.operators.state import city_calendar, with_stage
from hazeline.study import DEFAULT_STUDY, Study

# An event counts as changed if any of these columns differs. Descriptive text is ignored.
DIFF_COLUMNS = ("effective_date", "season", "stage_from", "stage_to")


def with_base_versions(valid_logs: DataFrame) -> DataFrame:
    """Map each `log_id` to the `base_id` and `base_version` of its city's previous version, or nulls if none."""
    ranked = with_ranks(
        valid_logs.select("log_id", "city", "version_no"),
        ["city"],
        "version_no",
        "log_id",
    )
    base_versions = ranked.selectExpr(
        "city", "place - 1 AS place", "log_id AS base_id", "version_no AS base_version"
    )
    return ranked.join(base_versions, ["city", "place"], "left").select(
        "log_id", "base_id", "base_version"
    )


def events_by_log(log_files: DataFrame) -> DataFrame:
    """Return the verified events of every log, keyed by `log_id`."""
    return _rename_city_to_log_id(
        get_verified_events(log_files.withColumn("city", F.col("log_id")))
    )


def stages_by_log(
    logs: DataFrame, events: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute each log's `stage` for every `obs_date` in the study."""
    return _rename_city_to_log_id(
        with_stage(
            city_calendar(_rename_log_id_to_city(logs), study),
            _rename_log_id_to_city(events),
        )
    )


def failed_state_checks(
    stages: DataFrame, events: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return events whose declared stages don't match the daily stage on the event date or the day before."""
    checks = check_state_against_events(
        _rename_log_id_to_city(stages), _rename_log_id_to_city(events), study
    )
    return _rename_city_to_log_id(checks.filter("NOT passed").drop("passed"))


def changed_events(events: DataFrame, base_versions: DataFrame) -> DataFrame:
    """Return each log's `added`, `removed` and `changed` events, with their `old_` and `new_` values."""
    diff = _diff_against_base(
        events.select("log_id", "event_id", F.struct(*DIFF_COLUMNS)),
        base_versions,
        "event_id",
    )
    return diff.selectExpr(
        "log_id",
        "event_id",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
        *(
            f"{side}.{name} AS {side}_{name}"
            for name in DIFF_COLUMNS
            for side in ("old", "new")
        ),
    )


def changed_days(stages: DataFrame, base_versions: DataFrame) -> DataFrame:
    """Return the days whose `new_stage` differs from the base version's `old_stage`.

    Days at stage 0 are filtered out before the shuffle.
    """
    diff = _diff_against_base(
        stages.filter("stage > 0").select("log_id", "obs_date", "stage"),
        base_versions,
        "obs_date",
    )
    return diff.select(
        "log_id",
        "obs_date",
        coalesce_zero("old").alias("old_stage"),
        coalesce_zero("new").alias("new_stage"),
    )


def revision_summary(
    validation_results: DataFrame,
    base_versions: DataFrame,
    events: DataFrame,
    stages: DataFrame,
    reports: dict[str, DataFrame],
) -> DataFrame:
    """Return one row of revision metrics per log. Metrics are null for logs that failed validation.

    `reports` holds the outputs of `failed_state_checks`, `changed_events` and `changed_days`
    under the keys "failed_state_checks", "changed_events" and "changed_days".
    """
    failed_checks, event_diff, stage_diff = (
        reports[name]
        for name in ("failed_state_checks", "changed_events", "changed_days")
    )
    count_inputs = {
        "n_events": events,
        "active_days": stages.filter("stage > 0"),
        "n_failed_checks": failed_checks,
    }
    labelled_dfs = [
        df.select("log_id", F.lit(name).alias("figure"))
        for name, df in count_inputs.items()
    ]
    labelled_dfs.append(event_diff.selectExpr("log_id", "'n_' || change AS figure"))
    count_cols = list(count_inputs)
    diff_cols = ["n_added", "n_removed", "n_changed"]
    counts = (
        union_all(labelled_dfs)
        .groupBy("log_id")
        .pivot("figure", count_cols + diff_cols)
        .count()
    )
    stage_diff_stats = stage_diff.groupBy("log_id").agg(
        F.count("*").alias("days_changed"), F.min("obs_date").alias("first_changed")
    )

    metrics = base_versions.join(counts, "log_id", "left").join(
        stage_diff_stats, "log_id", "left"
    )
    summary = validation_results.join(
        metrics.fillna(0, [*count_cols, *diff_cols, "days_changed"]), "log_id", "left"
    )
    return summary.select(
        "log_id",
        "city",
        "version_no",
        "passed",
        *count_cols,
        "base_version",
        *diff_cols,
        "days_changed",
        "first_changed",
    )


def _diff_against_base(df: DataFrame, base_versions: DataFrame, key: str) -> DataFrame:
    """Return the keys whose `new` value differs from the base version's `old` value.

    `df` must have three columns, in order: `log_id`, `key` and the value to compare.
    """
    base_values = (
        df.toDF("base_id", key, "old")
        .join(base_versions, "base_id")
        .select("log_id", key, "old")
    )
    return (
        df.toDF("log_id", key, "new")
        .join(base_values, ["log_id", key], "full")
        .filter("NOT new <=> old")
    )


def _rename_log_id_to_city(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("log_id", "city")


def _rename_city_to_log_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("city", "log_id")
