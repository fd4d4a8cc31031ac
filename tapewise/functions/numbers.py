"""Numeric expressions that treat undefined results as null, avoiding ANSI mode errors and NaN propagation."""

from collections.abc import Sequence

from tapewise.functions.sql import format_column_list, quoted

DECIMAL_PATTERN = r"\A[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)?\z"

# A column whose population standard deviation is below this is treated as constant.
MIN_STDDEV = 1e-12

# The optimizer recurses through chained ANDs, so hundreds of embedding columns would cause a stack overflow.
MAX_CHAINED_PREDICATES = 64


def is_finite(expr: str) -> str:
    """Build a predicate that is true for finite numbers, false for NaN and infinities, and null for null."""
    return f"(abs({expr}) < double('inf'))"


def all_finite(columns: Sequence[str]) -> str:
    """Build a predicate that checks ``is_finite`` for all of the given columns."""
    if len(columns) > MAX_CHAINED_PREDICATES:
        return f"forall(array({format_column_list(columns)}), _value -> {is_finite('_value')})"
    return " AND ".join(is_finite(quoted(name)) for name in columns)


def finite_or_null(expr: str) -> str:
    """Replace NaN and infinities with null."""
    return f"CASE WHEN {is_finite(expr)} THEN {expr} END"


def parse_decimal(text: str) -> str:
    """Parse a finite decimal with optional sign and exponent. Words, hex and suffixes such as ``1d`` return null."""
    return f"CASE WHEN {text} RLIKE r'{DECIMAL_PATTERN}' THEN {finite_or_null(f'try_cast({text} AS DOUBLE)')} END"


def share(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def f1_score(precision: str, recall: str, smoothing: float = 0.0) -> str:
    """Return the harmonic mean of precision and recall, with ``smoothing`` added to the denominator."""
    return share(
        f"2 * {precision} * {recall}", f"{precision} + {recall} + {smoothing!r}D"
    )
