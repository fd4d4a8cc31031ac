"""Spark SQL expression builders.

Builders take and return SQL expression strings, which include plain column names. Results can be nested and
passed to ``selectExpr``, ``where``, ``F.expr`` or ``add_columns``. Strings need only one JVM call per formula,
which keeps planning fast for tables with fifty or more features.
"""
