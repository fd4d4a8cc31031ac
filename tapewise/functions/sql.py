"""Helpers for quoting SQL identifiers and literals and applying named expressions to DataFrames."""

import datetime
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def format_column_list(columns: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(quoted(name) for name in columns)


def literal(value: object) -> str:
    """Format a Python value as a SQL literal. Floats become doubles, never decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, datetime.datetime):
        return f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat()}'"
    if isinstance(value, datetime.date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, (list, tuple)):
        return f"array({', '.join(literal(item) for item in value)})"
    raise TypeError(f"No SQL literal for a value of type {type(value).__name__}.")


def partition_by(columns: Sequence[str]) -> str:
    """Build a window's ``PARTITION BY`` clause, or an empty string if there are no columns."""
    return f"PARTITION BY {format_column_list(columns)}" if columns else ""


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(1)
        .filter("false")
        .select(lit(None).cast(StructType.fromDDL(schema)).alias("x"))
        .select("x.*")
    )


def add_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in one projection."""
    return df.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def aggregate_by(
    df: DataFrame, group_cols: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Group by ``group_cols`` and compute the named aggregates."""
    agg_cols = [
        F.expr(f"{expr} AS {quoted(name)}") for name, expr in aggregates.items()
    ]
    return df.groupBy(*map(quoted, group_cols)).agg(*agg_cols)
