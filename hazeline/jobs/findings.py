"""End-to-end event analysis job, from the master panel to each city's key findings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.execution import run_concurrently
from hazeline.jobs.panel import write_event_panel_reports, store_event_panel
from hazeline.operators.findings import CAVEAT, PanelAnalysis, city_findings
from hazeline.operators.sensitivity import profile_by_width, window_sensitivity
from hazeline.operators.stage_log import overlapping_events
from hazeline.sources.outputs import OutputFolder
from hazeline.sources.tables import Tables


def publish_event_findings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and validate the event panel, publish all analysis tables, and summarise the findings by city.

    Findings are derived from the published tables and include a caveat that they are descriptive and not
    weather-adjusted. Panel validation failures are reported but do not fail the job. A rerun overwrites all outputs.
    """
    tables = Tables(spark, data_dir)
    out = OutputFolder(spark, out_dir)
    readings, events = tables.readings, tables.events
    panel = store_event_panel(out, readings, events, tables.study)
    panel_reports, sensitivity_reports, _ = run_concurrently(
        spark,
        lambda: _publish_panel_tables(out, PanelAnalysis(panel)),
        lambda: _publish_sensitivity(out, readings, events),
        lambda: write_event_panel_reports(out, panel, readings, events),
    )
    reports = panel_reports | sensitivity_reports
    input_names = (
        "panel_overview",
        "window_sensitivity",
        "event_changes",
        "event_spread",
        "overlapping_events",
    )
    findings = city_findings(*(reports[name] for name in input_names))
    return out.write_report(
        "city_findings", findings.withColumn("caveat", F.lit(CAVEAT))
    ).drop("caveat")


def _publish_panel_tables(
    out: OutputFolder, analysis: PanelAnalysis
) -> dict[str, DataFrame]:
    return out.write_reports(
        {
            "panel_overview": analysis.cities,
            "event_profiles": analysis.event_profiles(),
            "event_missingness": analysis.event_missingness(),
            "pooled_profile": analysis.pooled_profile(),
            "period_stats": analysis.period_stats(),
            "event_spread": analysis.event_spread(),
            "event_changes": analysis.event_changes(),
            "weather_profile": analysis.weather_profile(),
            "weather_period_table": analysis.weather_period_table(),
        }
    )


def _publish_sensitivity(
    out: OutputFolder, readings: DataFrame, events: DataFrame
) -> dict[str, DataFrame]:
    """Write the window sensitivity reports. Uses the readings because the widest window extends beyond the panel."""
    return out.write_reports(
        {
            "window_sensitivity": window_sensitivity(readings, events),
            "profile_by_width": profile_by_width(readings, events),
            "overlapping_events": overlapping_events(events),
        }
    )
