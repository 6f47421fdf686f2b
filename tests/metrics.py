"""Helpers for reading Spark SQL metrics from a DataFrame's executed plan."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def collect_plan_metric(df: DataFrame, node_name: str, metric: str) -> list[int]:
    """Execute `df` and return the value of `metric` for each `node_name` node in its final physical plan."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    nodes = _walk_plan(execution.executedPlan())
    return [
        node.metrics().apply(metric).value()
        for node in nodes
        if node.nodeName() == node_name
    ]


def _walk_plan(node) -> Iterator:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    for index in range(node.children().size()):
        yield from _walk_plan(node.children().apply(index))
