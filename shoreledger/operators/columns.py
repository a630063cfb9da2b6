"""Column helpers that prevent repeated evaluation of expensive expressions."""

from pyspark.sql import DataFrame


def with_column_once(df: DataFrame, output_col: str, expression: str) -> DataFrame:
    """Add a SQL expression as a column that is evaluated once per row.

    Spark inlines a regular column's expression into every filter that references it, which would parse the same page
    or payload repeatedly. Generator output is never inlined.
    """
    return df.selectExpr("*", f"explode(array({expression})) AS {output_col}")
