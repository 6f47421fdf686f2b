"""Validation rules for event logs. Validation never modifies, repairs or reorders a log.

ERROR means the log should not be loaded. FLAG marks a record that may be valid but needs manual
review. NOT_READY marks incomplete work, such as an empty log or an unverified record.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.text import STAGES, parse_date, parse_stage, trimmed
from hazeline.operators.joins import union_all
from hazeline.sources.event_logs import LOG_COLUMNS, parse_log_records, split_logs
from hazeline.study import DEFAULT_STUDY, Study

ERROR = "ERROR"
FLAG = "FLAG"
NOT_READY = "NOT_READY"

# Fields that must be non-empty.
REQUIRED_FIELDS = (
    "event_id",
    "effective_date",
    "season",
    "action_type",
    "official_order_title",
    "official_source",
    "verified",
)

# Allowed values for each categorical column; valid seasons come from the study.
ALLOWED_VALUES = {
    "action_type": ("invoke", "escalate", "de_escalate", "revoke", "other"),
    "event_direction": (
        "activation",
        "escalation",
        "de_escalation",
        "full_revocation",
        "other",
    ),
    "immediate_effect": ("Yes", "No"),
    "verified": ("Yes", "No"),
}

# Stage transitions as (action type, event direction, SQL condition the stages must satisfy).
VALID_TRANSITIONS = (
    ("invoke", "activation", "old_stage = 0 AND new_stage >= 1"),
    ("escalate", "escalation", "new_stage > old_stage"),
    ("de_escalate", "de_escalation", "new_stage >= 1 AND new_stage < old_stage"),
    ("revoke", "full_revocation", "new_stage = 0"),
)

# Map each raw field to its parsed column, which is null if parsing fails.
DATE_COLUMNS = {"order_date": "order_day", "effective_date": "effective_day"}
STAGE_COLUMNS = {"stage_from": "old_stage", "stage_to": "new_stage"}


class Rule(NamedTuple):
    """A validation rule for `field`. Records matching the SQL predicate `broken` produce a finding."""

    field: str
    code: str
    severity: str
    broken: str
    advice: str


def field_rules(study: Study = DEFAULT_STUDY) -> Iterator[Rule]:
    """Yield the validation rules for individual fields."""
    for field in REQUIRED_FIELDS:
        yield Rule(
            field, "missing_required", ERROR, f"{field} = ''", "must be filled in"
        )
    yield Rule(
        "effective_date",
        "missing_effective_date",
        ERROR,
        "effective_date = ''",
        "anchors the event",
    )
    for field, date_col in DATE_COLUMNS.items():
        is_invalid_date = f"{field} != '' AND {date_col} IS NULL"
        yield Rule(
            field,
            f"bad_{field}",
            ERROR,
            is_invalid_date,
            "must be a real date as year-month-day",
        )
    for field, stage_col in STAGE_COLUMNS.items():
        advice = f"must be a whole number from {STAGES[0]} to {STAGES[-1]}"
        yield Rule(field, f"bad_{field}", ERROR, f"{stage_col} IS NULL", advice)
    seasons = [season.label for season in study.seasons]
    for field, allowed_values in {"season": seasons, **ALLOWED_VALUES}.items():
        is_invalid_value = (
            f"{field} NOT IN ({', '.join(map(repr, ('', *allowed_values)))})"
        )
        yield Rule(
            field,
            f"bad_{field}",
            ERROR,
            is_invalid_value,
            f"must be one of {', '.join(allowed_values)}",
        )
    is_unverified = "verified IN ('', 'No')"
    yield Rule(
        "verified",
        "not_verified",
        NOT_READY,
        is_unverified,
        "awaits a check against the order",
    )
    is_invalid_url = "official_source != '' AND official_source NOT RLIKE '^https?://'"
    yield Rule(
        "official_source",
        "source_not_url",
        FLAG,
        is_invalid_url,
        "should link to the order",
    )


def transition_rules() -> Iterator[Rule]:
    """Yield the stage transition rules, which apply only when both stages parse successfully."""
    for code, predicate, advice in (
        ("no_state_change", "new_stage = old_stage", "equals stage_from"),
        ("multi_stage_escalation", "new_stage - old_stage >= 2", "skips a stage"),
        (
            "multi_stage_de_escalation",
            "old_stage - new_stage >= 2 AND new_stage > 0",
            "skips a stage",
        ),
    ):
        yield Rule("stage_to", code, FLAG, predicate, advice)
    for action, direction, condition in VALID_TRANSITIONS:
        is_mismatch = f"old_stage + new_stage IS NOT NULL AND NOT ({condition})"
        for field, code, value in (
            ("action_type", "action_stage_mismatch", action),
            ("event_direction", "direction_stage_mismatch", direction),
        ):
            yield Rule(
                field,
                code,
                FLAG,
                f"{field} = '{value}' AND {is_mismatch}",
                "does not fit the stages",
            )


def parse_records(records: DataFrame) -> DataFrame:
    """Trim every field from `parse_log_records` and add the parsed date and stage columns."""
    trimmed_cols = (f"{trimmed(name)} AS {name}" for name in LOG_COLUMNS)
    return records.selectExpr("log_id", "city", "row_no", *trimmed_cols).selectExpr(
        "*",
        *(
            f"{parse_date(field)} AS {date_col}"
            for field, date_col in DATE_COLUMNS.items()
        ),
        *(
            f"{parse_stage(field)} AS {stage_col}"
            for field, stage_col in STAGE_COLUMNS.items()
        ),
    )


def validate_records(records: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Return one row per record and violated rule, in a single pass over `parse_log_records` output."""
    findings_sql = ", ".join(f"""if({rule.broken},
               struct('{rule.field}' AS field, '{rule.code}' AS code, '{rule.severity}' AS severity,
                      concat('{rule.field} "', {rule.field}, '" {rule.advice}') AS message),
               NULL)""" for rule in rules)
    return (
        parse_records(records)
        .selectExpr("log_id", "row_no", f"explode(array({findings_sql})) AS finding")
        .filter("finding IS NOT NULL")
        .select("log_id", "row_no", "finding.*")
    )


def validate_files(log_files: DataFrame) -> DataFrame:
    """Check each log for a mismatched header, no records, duplicate event IDs and out-of-order dates."""
    records = parse_log_records(log_files)
    placeholder_cols = ("'' AS event_id", "CAST(array() AS array<int>) AS row_nos")
    structure_findings = (
        split_logs(log_files)
        .filter("NOT header_ok OR size(records) = 0")
        .selectExpr(
            "log_id",
            "if(header_ok, 'empty_file', 'columns_mismatch') AS code",
            f"if(header_ok, '{NOT_READY}', '{ERROR}') AS severity",
            "if(header_ok, 'the log has no records yet', concat('unexpected header: ', header)) AS message",
            *placeholder_cols,
        )
    )
    duplicate_findings = (
        records.groupBy("log_id", F.expr(trimmed("event_id")).alias("event_id"))
        .agg(F.sort_array(F.collect_list("row_no")).alias("row_nos"))
        .filter("event_id != '' AND size(row_nos) > 1")
        .selectExpr(
            "*",
            "'duplicate_event_id' AS code",
            f"'{ERROR}' AS severity",
            "concat(event_id, ' names records ', string(row_nos)) AS message",
        )
    )
    date_order_findings = (
        records.selectExpr("log_id", "row_no", f"{parse_date('effective_date')} AS day")
        .withColumn(
            "previous_day",
            F.lag("day").over(Window.partitionBy("log_id").orderBy("row_no")),
        )
        .groupBy("log_id")
        .agg(
            F.expr("min(row_no) FILTER (WHERE day < previous_day)").alias("row_no"),
            F.expr("count(day) = count(*)").alias("all_readable"),
        )
        .filter("all_readable AND row_no IS NOT NULL")
        .selectExpr(
            "log_id",
            "'not_chronological' AS code",
            f"'{ERROR}' AS severity",
            "concat('record ', row_no, ' takes effect before the one above it') AS message",
            *placeholder_cols,
        )
    )
    return union_all(
        [structure_findings, duplicate_findings, date_order_findings]
    ).select("log_id", "code", "event_id", "severity", "row_nos", "message")


def validate_logs(log_files: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Return all record-level and file-level findings; `row_no` is null for file-level findings."""
    record_findings = validate_records(
        parse_log_records(log_files), [*field_rules(study), *transition_rules()]
    )
    return record_findings.unionByName(
        validate_files(log_files), allowMissingColumns=True
    ).select("log_id", "severity", "code", "row_no", "message")


def summarise_validation(log_files: DataFrame, findings: DataFrame) -> DataFrame:
    """Return each log's finding counts by severity, verified error-free record count and pass status."""
    severities = {"n_errors": ERROR, "n_flags": FLAG, "n_not_ready": NOT_READY}
    severity_counts = findings.groupBy("log_id").agg(
        *(
            F.expr(f"count_if(severity = '{level}')").alias(name)
            for name, level in severities.items()
        )
    )
    ready_counts = (
        parse_log_records(log_files)
        .filter(f"{trimmed('verified')} = 'Yes'")
        .join(
            findings.filter(f"severity = '{ERROR}'"), ["log_id", "row_no"], "left_anti"
        )
        .groupBy("log_id")
        .agg(F.count("*").alias("n_ready"))
    )
    return (
        split_logs(log_files)
        .selectExpr("log_id", "city", "version_no", "bigint(size(records)) AS n_rows")
        .join(severity_counts, "log_id", "left")
        .join(ready_counts, "log_id", "left")
        .fillna(0, [*severities, "n_ready"])
        .selectExpr("*", "n_errors = 0 AS passed")
    )
