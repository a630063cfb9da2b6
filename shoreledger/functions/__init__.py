"""Row-level expressions, all evaluated in the JVM.

`parsing`, `text`, `times` and `geo` return Columns. `markup`, `delimited` and `json_objects` nest many lambdas, which
are more readable in SQL, so they take and return SQL strings for use with `selectExpr` or `expr`.
"""
