"""Tests for physical plan properties that affect cluster performance but are not visible in query results."""

import inspect
import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline import Tables, reports
from hazeline.catalog import COMMANDS, JOBS, QUERIES, STREAMS
from hazeline.operators.before_after import before_after
from hazeline.operators.event_profiles import event_missingness, event_profiles
from hazeline.operators.state import merge_state
from hazeline.streaming.runner import TriggerConfig
from tests.building import (
    make_event,
    make_dataframe,
    make_raw_file_name,
    make_raw_text,
    make_reading,
    make_station,
    write_files,
)

UNSCALABLE_OPERATORS = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
DATE_PUSHDOWN_PATTERN = (
    r"PushedFilters: .*GreaterThanOrEqual\(obs_date,.*LessThanOrEqual\(obs_date,"
)


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@pytest.fixture
def stored_plans(spark, monkeypatch) -> list[str]:
    """Capture the plan of every DataFrame checkpointed or written during a test."""
    plans, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write.fget

    def capture_plan(df: DataFrame) -> DataFrame:
        plans.append(
            df._sc._jvm.PythonSQLUtils.explainString(
                df._jdf.queryExecution(), "formatted"
            )
        )
        return df

    monkeypatch.setattr(df_class, "checkpoint", lambda df: checkpoint(capture_plan(df)))
    monkeypatch.setattr(df_class, "write", property(lambda df: write(capture_plan(df))))
    return plans


@pytest.mark.parametrize("name", QUERIES)
def test_queries_avoid_cross_joins_and_python_udfs(
    large, sample_dir, stored_plans, name
):
    plan = explain_plan(QUERIES[name](large, sample_dir))
    assert not any(
        re.search(UNSCALABLE_OPERATORS, step_plan)
        for step_plan in [plan, *stored_plans]
    )
    # Only distinct dates and measures are safe to broadcast: their size is bounded regardless of data volume.
    assert set(re.findall(r"BroadcastExchange\nInput \[\d+\]: \[(\w+)", plan)) <= {
        "obs_date",
        "measure",
    }


@pytest.mark.parametrize(
    ("name", "block_days"),
    [
        ("before_after", 7),
        ("event_windows", 16),
        ("station_by_stage", 7),
        ("enriched_panel", 7),
    ],
)
def test_readings_are_hash_partitioned_by_city_and_date_bucket(
    large, sample_dir, name, block_days
):
    plan = explain_plan(QUERIES[name](large, sample_dir))
    assert re.search(
        rf"hashpartitioning\(city#\d+, \(.*unix_date\(obs_date#\d+\).* div {block_days}\)",
        plan,
    )


def test_scan_pushes_down_season_filters_and_prunes_columns(large, sample_dir):
    plan = explain_plan(QUERIES["reporting_by_day"](large, sample_dir))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(obs_date,2022-10-01\)", plan
    )
    assert "ReadSchema: struct<city:string,obs_date:date,pm25_ugm3:double>" in plan


@pytest.mark.parametrize(
    "name",
    ["before_after", "pooled_profile", "before_after_by_width", "sliced_station_ranks"],
)
def test_date_range_filters_are_pushed_down(large, sample_dir, stored_plans, name):
    plans = [explain_plan(QUERIES[name](large, sample_dir)), *stored_plans]
    assert any(re.search(DATE_PUSHDOWN_PATTERN, plan) for plan in plans)


@pytest.mark.parametrize(
    "name",
    [
        "before_after",
        "event_trajectory",
        "exceedance_counts",
        "like_for_like_seasons",
        "season_rankings",
    ],
)
def test_report_scans_readings_once_with_date_pushdown(large, sample_dir, name):
    reports.open_views(large, sample_dir)
    _, report = reports.load_report(large, name)
    report.collect()
    assert re.search(DATE_PUSHDOWN_PATTERN, explain_plan(report))
    final_plan = (
        report._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert len(re.findall(r"FileScan parquet \[[^]]*pm25_ugm3", final_plan)) == 1


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, job in JOBS.items()
        if "data_dir" in inspect.signature(job).parameters
    ],
)
def test_jobs_avoid_cross_joins_and_python_udfs(
    large, sample_dir, tmp_path, stored_plans, name
):
    input_dirs = {"data_dir": sample_dir}
    if "raw_dir" in inspect.signature(JOBS[name]).parameters:
        input_dirs["raw_dir"] = write_files(
            tmp_path / "raw", {make_raw_file_name("a"): make_raw_text(["2023-01-01,5"])}
        )
    plans = [explain_plan(JOBS[name](large, **input_dirs)), *stored_plans]
    assert len(plans) > 1 and not any(
        re.search(UNSCALABLE_OPERATORS, plan) for plan in plans
    )


@pytest.mark.parametrize(
    ("name", "n_scans"),
    [
        ("publish_warehouse", 2),
        ("dashboard_measures", 2),
        ("station_rollup", 3),
        ("describe_measures", 1),
    ],
)
def test_commands_avoid_redundant_scans_of_readings(
    large, sample_dir, stored_plans, name, n_scans
):
    plans = [explain_plan(COMMANDS[name](large, sample_dir)), *stored_plans]
    assert (
        sum(plan.count(f"{sample_dir}/station_days.parquet]") for plan in plans)
        == n_scans
    )


def test_ingestion_shuffles_rows_once(spark, tmp_path, stored_plans):
    raw_dir = write_files(
        tmp_path / "raw", {make_raw_file_name("a"): make_raw_text(["2023-01-01,5"])}
    )
    JOBS["ingest_station_files"](
        spark, raw_dir, make_dataframe(spark, "stations", [make_station("a")])
    )
    (plan,) = (
        plan
        for plan in stored_plans
        if re.search(r"AdaptiveSparkPlan\nOutput \[12\]: \[station_id", plan)
    )
    assert "rangepartitioning(owner" in plan and not re.search(
        r"partitioning\([^)]*obs_date", plan
    )


def test_stream_avoids_cross_joins_and_python_udfs(
    large, sample, tmp_path, stored_plans
):
    sample.read("reading_updates").repartition(2).write.parquet(
        feed_dir := str(tmp_path / "feed")
    )
    stored_plans.clear()
    STREAMS["stream_daily_trends"](
        large,
        feed_dir,
        Tables(large, sample.data_dir).registry,
        pace=TriggerConfig(files_per_batch=1),
    )
    assert len(stored_plans) == 4 and not any(
        re.search(UNSCALABLE_OPERATORS, plan) for plan in stored_plans
    )


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a session with a 10 KB skewed partition threshold and automatic broadcast joins disabled."""
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.autoBroadcastJoinThreshold": "-1",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "adaptive.advisoryPartitionSizeInBytes": "10k",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


@pytest.mark.parametrize(
    ("operator", "crowded"),
    [
        (before_after, "station_id"),
        (merge_state, "station_id"),
        (event_profiles, "event_id"),
        (event_missingness, "event_id"),
    ],
)
def test_aqe_splits_skewed_city_partition(skewed, operator, crowded):
    generated_ids = F.explode(F.sequence(F.lit(1), F.lit(20_000)))
    tables = {
        "station_id": make_dataframe(
            skewed,
            "station_days",
            [make_reading("a", "2022-11-02"), make_reading("a", "2022-05-05")],
        ),
        "event_id": make_dataframe(
            skewed, "stage_events", [make_event(1, "2022-11-01", 0, 1)]
        ),
    }
    tables[crowded] = tables[crowded].withColumn(crowded, generated_ids).repartition(8)

    result = operator(*tables.values())
    assert len(result.collect()) >= 20_000
    assert re.search(
        r"Join\(skew=true\).*\nLeft keys \[\d\]: \[(city#\d+, \(cast|city_key)",
        explain_plan(result),
    )
