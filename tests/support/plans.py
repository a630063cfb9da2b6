"""Helpers for inspecting Spark physical plans and execution metrics."""

import io
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode=mode)
    return stdout.getvalue()


def count_shuffles(df: DataFrame) -> int:
    return physical_plan(df).count("- Exchange ")


def largest_partition_share(df: DataFrame) -> float:
    sizes = [
        row["count"]
        for row in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and count the rows output by its Parquet scans. AQE must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if scan.nodeName().startswith("Scan parquet")
    )


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Run the query and count the rows written by shuffles that include `column`. AQE must be disabled."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    n_rows = 0
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames()):
            n_rows += node.metrics().apply("shuffleRecordsWritten").value()
    return n_rows
