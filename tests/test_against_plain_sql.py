"""Check every query and table job against its reference SQL on realistic and edge-case data."""

import pytest

from hazeline import reports
from hazeline.catalog import COMMANDS
from hazeline.plain_sql import load_sql, prepend_shared_definitions
from tests.comparing import assert_same_rows, run_sql

STATEMENTS = load_sql("hazeline.plans", "hazeline.jobs")


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def awkward_views(spark, awkward_dir):
    session = spark.newSession()
    reports.open_views(session, awkward_dir)
    return session


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, name, data_dir):
    assert_same_rows(
        COMMANDS[name](spark, data_dir), run_sql(STATEMENTS[name], data_dir)
    )


@pytest.mark.parametrize("kind", ["field", "transition", "file"])
def test_log_findings_match_reference_sql(spark, kind, data_dir):
    findings = COMMANDS[f"log_{kind}_findings"](spark, data_dir)
    assert_same_rows(
        findings.drop("message"),
        run_sql(prepend_shared_definitions(f"FROM {kind}_findings"), data_dir),
    )
    assert findings.filter("message IS NULL").isEmpty()


@pytest.mark.parametrize("name", reports.STANDING_REPORTS)
def test_standing_report_matches_reference_sql(awkward_views, awkward_dir, name):
    _, report = reports.load_report(awkward_views, name)
    assert_same_rows(report, run_sql(STATEMENTS[name], awkward_dir))


@pytest.mark.parametrize(
    "wrong",
    [
        "SELECT 1 AS k, 0.51::DOUBLE AS v",
        "SELECT 1 AS k, 0.5::DOUBLE AS v FROM range(2)",
    ],
)
def test_assert_same_rows_detects_mismatch(spark, sample_dir, wrong):
    with pytest.raises(AssertionError):
        assert_same_rows(
            spark.sql("SELECT 1 AS k, 0.5D AS v"), run_sql(wrong, sample_dir)
        )
