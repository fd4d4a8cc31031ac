"""Test helpers for comparing tables, running SQL in DuckDB and building small inputs."""

import datetime

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapewise.sources.logs import BAR_FIELDS, SCHEMAS


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if name in sql:
                connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual, expected, tolerance=1e-9):
    """Assert that columns, types and rows match, ignoring row order. Floats are compared within ``tolerance``."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    order = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=lambda name: name in float_columns)
    ]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for name, _ in order:
        if name in float_columns:
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls of {name}"
            actual_values = actual[name].drop_null().to_numpy()
            expected_values = expected[name].drop_null().to_numpy()
            np.testing.assert_allclose(
                actual_values,
                expected_values,
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        else:
            assert actual[name].equals(expected[name]), name


def day(offset):
    return datetime.date(2024, 1, 1) + datetime.timedelta(days=int(offset))


def arrow_table(rows, schema):
    struct = StructType.fromDDL(schema)
    return pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )


def make_df(spark, rows, schema):
    """Create a small DataFrame via Arrow to avoid starting a Python worker."""
    return spark.createDataFrame(arrow_table(rows, schema), StructType.fromDDL(schema))


def make_bars(spark, closes, symbol="AAA", volumes=None):
    """Create clean bars on consecutive days, each with a high-low range of 1 centred on its close."""
    volumes = [100] * len(closes) if volumes is None else volumes
    rows = [
        (symbol, day(i), float(c), c + 0.5, c - 0.5, float(c), float(v))
        for i, (c, v) in enumerate(zip(closes, volumes))
    ]
    return make_df(spark, rows, BAR_FIELDS)


def random_walk(days, seed=0):
    return np.round(
        100 * np.cumprod(1 + np.random.default_rng(seed).normal(0, 0.01, days)), 2
    ).tolist()


def column(df, name, order="trade_date"):
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order])]


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def to_tuples(table):
    return [tuple(row.values()) for row in table.to_pylist()]


def pairwise_auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return (
        (score_diffs > 0).mean() + (score_diffs == 0).mean() / 2
        if score_diffs.size
        else 0.5
    )


def get_physical_plan(df):
    """Return the physical plan as text. After an action, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==\n   ")[0]
    )


def capture_scanned_files(spark, action):
    """Run ``action`` and return the Parquet input files of every scan that it created, on any thread."""
    files = set()

    def spy_on(read):
        def wrapper(reader, *args, **kwargs):
            df = read(reader, *args, **kwargs)
            files.update(df.inputFiles())
            return df

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("parquet", "load"):
            patch.setattr(
                type(spark.read), name, spy_on(getattr(type(spark.read), name))
            )
        action()
    return files


def capture_write_plans(spark, action):
    """Run ``action`` and return the columns and physical plan of every non-bucketed table that it wrote."""
    writes = []
    original_save = type(spark.range(0).write).save

    def save_spy(writer, *args, **kwargs):
        writes.append((writer._df.columns, get_physical_plan(writer._df)))
        return original_save(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(spark.range(0).write), "save", save_spy)
        action()
    return writes


def fit_reference_model(features, labels, weights=None, classes=1):
    """Fit regularised logistic or softmax regression by accelerated gradient descent; return (coefficients, intercepts)."""
    design = np.column_stack([features, np.ones(len(features))])
    weights = np.ones(len(design)) if weights is None else np.asarray(weights)
    targets = np.asarray(labels)[:, None] == (
        np.arange(classes) if classes > 1 else [1]
    )
    l2_mask = np.append(np.ones(design.shape[1] - 1), 0)[:, None]
    preconditioner = np.linalg.inv(
        (design.T * weights) @ design / (2 if classes > 1 else 4)
        + np.diag(l2_mask[:, 0])
    )
    params = lookahead = np.zeros((design.shape[1], classes))
    for _ in range(50_000):
        gradient = (
            design.T @ ((chances(design @ lookahead) - targets) * weights[:, None])
            + l2_mask * lookahead
        )
        if abs(gradient).max() < 1e-9:
            return lookahead[:-1], lookahead[-1]
        next_params = lookahead - preconditioner @ gradient
        params, lookahead = next_params, next_params + 0.9 * (next_params - params)
    raise AssertionError("gradient descent did not converge")


def chances(logits):
    if logits.shape[1] == 1:
        return 1 / (1 + np.exp(-logits))
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def reference_probabilities(
    train, test, features, labels, weights=None, classes=1, scale=True
):
    """Fit the reference model on ``train`` and return its predicted probabilities for ``test``."""
    mean, std = (
        (train[features].mean(), train[features].std(ddof=0))
        if scale
        else (0, np.float64(1))
    )
    std = np.where(std < 1e-12, 1, std)
    coefficients, intercepts = fit_reference_model(
        ((train[features] - mean) / std).to_numpy(float), labels, weights, classes
    )
    return chances(
        ((test[features] - mean) / std).to_numpy(float) @ coefficients + intercepts
    )


def to_pandas(data, *order):
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return table.to_pandas().sort_values(list(order), ignore_index=True)
