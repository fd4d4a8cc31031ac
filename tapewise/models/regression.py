"""Ordinary least squares (OLS) per symbol, with multicollinearity and heteroskedasticity diagnostics."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapewise.functions.numbers import MIN_STDDEV, all_finite
from tapewise.functions.sql import quoted
from tapewise.models.per_symbol import to_column_array
from tapewise.operators.splits import IS_TRAIN

FIELDS = (
    "symbol STRING, feature STRING, train_rows BIGINT, coefficient DOUBLE, vif DOUBLE, "
    "intercept DOUBLE, r_squared DOUBLE, breusch_pagan DOUBLE, test_rmse DOUBLE"
)

# Above this variance inflation factor a feature is nearly collinear with the others, so its coefficient is meaningless.
MAX_VIF = 1e8


def _fit_ols(train: np.ndarray, test: np.ndarray) -> list[dict]:
    """Fit OLS with the last column as the target. Return per-feature statistics, or ``[]`` for a degenerate fit."""
    num_rows, num_columns = train.shape
    if num_rows < num_columns + 1:
        return []
    # Subtract the first row so that a constant feature has a standard deviation of exactly zero.
    shifted = train[:, :-1] - train[0, :-1]
    target = train[:, -1]
    means = shifted.mean(axis=0)
    stddevs = shifted.std(axis=0)
    if not (np.isfinite(stddevs).all() and stddevs.min() >= MIN_STDDEV):
        return []
    u, singular_values, vt = np.linalg.svd(
        (shifted - means) / stddevs, full_matrices=False
    )
    v_sigma_inv = vt.T / np.maximum(singular_values, MIN_STDDEV)

    def compute_r_squared(values: np.ndarray) -> float:
        return np.sum((u.T @ (values - values.mean())) ** 2) / (
            num_rows * values.var() or 1
        )

    centred = target - target.mean()
    vifs = num_rows * (v_sigma_inv**2).sum(axis=1)
    coefficients = v_sigma_inv @ (u.T @ centred)
    residuals = centred - u @ (u.T @ centred)
    if vifs.max() > MAX_VIF or residuals.std() < MIN_STDDEV:
        return []
    test_errors = (
        (test[:, :-1] - train[0, :-1] - means) / stddevs @ coefficients
        + target.mean()
        - test[:, -1]
    )
    model_stats = {
        "train_rows": num_rows,
        "intercept": target.mean(),
        "r_squared": compute_r_squared(target),
        "breusch_pagan": num_rows * compute_r_squared(residuals**2),
        "test_rmse": np.sqrt(np.mean(test_errors**2)) if len(test_errors) else None,
    }
    return [
        {"coefficient": coefficient, "vif": vif, **model_stats}
        for coefficient, vif in zip(coefficients, vifs)
    ]


def fit_regression(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Regress ``target`` on the standardised features of each symbol's complete training rows.

    Returns one row per symbol and feature. ``vif`` is the feature's variance inflation factor. ``breusch_pagan`` is
    the row count times the R-squared of the squared residuals on the features; large values indicate
    heteroskedasticity. Symbols with too few rows, a constant or collinear feature, or a perfect fit are omitted.
    """
    schema = StructType.fromDDL(FIELDS)
    numeric_columns = [*features, target]
    arrow_schema = to_arrow_schema(schema)

    def fit_symbol(history: pa.Table) -> pa.Table:
        history = history.sort_by("trade_date")
        values = to_column_array(history, numeric_columns).T
        is_train = history["is_train"].to_numpy()
        feature_stats = _fit_ols(values[is_train], values[~is_train])
        symbol = history["symbol"][0].as_py()
        records = [
            {"symbol": symbol, "feature": name, **stats}
            for name, stats in zip(features, feature_stats)
        ]
        return pa.Table.from_pylist(records, arrow_schema)

    columns = [
        "symbol",
        "trade_date",
        f"{IS_TRAIN} AS is_train",
        *map(quoted, numeric_columns),
    ]
    return (
        df.where(all_finite(numeric_columns))
        .selectExpr(*columns)
        .groupBy("symbol")
        .applyInArrow(fit_symbol, schema)
    )
