"""Shared test helpers for building rows, running reference SQL and comparing tables."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from courtsight.operators.skew import HEAVY_GROUP_CONF_KEY
from courtsight.reference_sql import reference_sql
from courtsight.sources.schemas import SCHEMAS


def data_folder(scale: str) -> str:
    """Return the test dataset directory for a scale factor."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def make_stint(
    playerid: str, season: int, stint_number: int = 0, tmid: str = "T", **overrides
) -> dict:
    """Build a raw stint record that defaults to an efficiency of 12.5 and 10 points per game."""
    defaults = {
        "gp": 10,
        "points": 100,
        "rebounds": 50,
        "drebounds": 30,
        "assists": 20,
        "steals": 10,
    }
    defaults |= {"blocks": 5, "turnovers": 15, "pf": 20}
    defaults |= {"fgmade": 40, "fgattempted": 80, "ftmade": 15, "ftattempted": 20}
    ids = {
        "playerid": playerid,
        "season": season,
        "stint": stint_number,
        "tmid": tmid,
        "lgid": "L",
    }
    return ids | defaults | overrides


def make_arrow_table(name: str, records: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[name]))


def table(spark: SparkSession, name: str, records: list[dict]) -> DataFrame:
    """Build a Spark DataFrame from `records` using `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(name, records), SCHEMAS[name])


def write_inputs(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to `data_dir` and return its path. Unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
        return conn.sql(query).to_arrow_table()


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run the named reference SQL query and return its result."""
    return run_sql(data_dir, reference_sql()[name])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, rtol=1e-9
) -> None:
    """Assert that columns, types and rows match, ignoring row order and using a float tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_cols = [
        name for name in actual.column_names if name not in float_cols
    ] + float_cols
    actual, expected = (
        t.sort_by([(name, "ascending") for name in sort_cols])
        for t in (actual, expected)
    )
    for name in sort_cols:
        if name in float_cols:
            assert (
                actual[name].is_null().to_pylist()
                == expected[name].is_null().to_pylist()
            ), name
            arrays = (actual[name].to_numpy(), expected[name].to_numpy())
            np.testing.assert_allclose(*arrays, rtol=rtol, atol=rtol, err_msg=name)
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def to_sorted_pandas(df: DataFrame | pa.Table, *sort_cols: str) -> pd.DataFrame:
    """Convert to a pandas DataFrame sorted by `sort_cols`."""
    pdf = (df.toArrow() if isinstance(df, DataFrame) else df).to_pandas()
    return pdf.sort_values(list(sort_cols), ignore_index=True)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def fit_numpy_ridge(features, labels, alpha: float) -> tuple[np.ndarray, float]:
    """Return ridge coefficients and intercept fitted on raw rows. `alpha=0` gives least squares."""
    features = np.asarray(features, dtype=float)
    labels = np.asarray(labels, dtype=float)
    n_features = features.shape[1]
    augmented = np.vstack(
        [features - features.mean(axis=0), np.sqrt(alpha) * np.eye(n_features)]
    )
    targets = np.append(labels - labels.mean(), np.zeros(n_features))
    coefficients = np.linalg.lstsq(augmented, targets, rcond=1e-12)[0]
    return coefficients, labels.mean() - features.mean(axis=0) @ coefficients


def rmse(predicted, actual) -> float:
    """Return the root mean squared error."""
    return float(np.sqrt(np.mean((np.asarray(predicted) - np.asarray(actual)) ** 2)))


def list_stored_models(output_dir: Path) -> list[Path]:
    """List the paths of all stored model versions in an output directory."""
    return sorted(output_dir.glob("models/**/model.json"))


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily set Spark configs. They are unset on exit, so must start at their defaults."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def override_skew_threshold(spark: SparkSession, threshold: int):
    """Treat groups above `threshold` rows as skewed, to exercise skew handling on small data."""
    return settings(spark, {HEAVY_GROUP_CONF_KEY: str(threshold)})
