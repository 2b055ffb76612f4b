"""Test helpers for building input data and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from visitloom.sources.schemas import SESSION_STRUCTS, TABLE_SCHEMAS

_SQL_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def session(
    visitor_id: str = "1", visit: int = 1, date: str = "20170701", **fields: Any
) -> dict:
    """Build a session row, nesting ``fields`` in their structs by name; ``hits`` is the hit list."""
    row = {"fullVisitorId": visitor_id, "visitId": visit, "date": date}
    row["hits"] = fields.pop("hits", None)
    for name, struct in SESSION_STRUCTS.items():
        row[name] = {
            key: fields.pop(key) for key in struct.names if key in fields
        } or None
    assert not fields, f"Unknown fields: {fields}"
    return row


def purchase_hit(*products: tuple[str | None, int | None]) -> dict:
    """Build a completed-purchase hit from (SKU, quantity) pairs, with a unit price of 2."""
    line_items = [
        {
            "productSKU": sku,
            "v2ProductName": "x",
            "productQuantity": qty,
            "productPrice": 2_000_000,
        }
        for sku, qty in products
    ]
    return {
        "type": "PAGE",
        "eCommerceAction": {"action_type": "6"},
        "product": line_items,
    }


def arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def create_sessions_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(
        arrow_table("web_sessions", rows), TABLE_SCHEMAS["web_sessions"]
    )


def append_input_file(data_dir: Path, name: str, rows: Sequence[dict]) -> str:
    """Append rows to an input table as a new Parquet file and return the data directory."""
    path = data_dir / f"{name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(name, rows), path / f"part-{len(list(path.iterdir()))}.parquet"
    )
    return str(data_dir)


def run_sql(data_dir: str, query: str) -> duckdb.DuckDBPyRelation:
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in query:
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
    return conn.sql(query)


def load_training_sessions(data_dir: str) -> pd.DataFrame:
    """Load flattened sessions for the training year with DuckDB, independently of Spark."""
    query = """
        SELECT fullVisitorId, fullVisitorId || visitId AS session_id,
               strptime(date, '%Y%m%d') AS date, totals.*, trafficSource.*, device.*, geoNetwork.*,
               coalesce(totals.transactionRevenue, 0) / 1e6 AS revenue
        FROM web_sessions
        WHERE date BETWEEN '20160801' AND '20170731'
    """
    return run_sql(data_dir, query).to_arrow_table().to_pandas()


def z_scores(values: pd.DataFrame | pd.Series) -> pd.DataFrame | pd.Series:
    return (values - values.mean()) / values.std()


def assert_valid_confusion_metrics(metrics: pd.DataFrame, n_examples: int) -> None:
    tp = metrics.tp
    fp = metrics.fp
    tn = metrics.tn
    fn = metrics.fn
    assert set(tp + fp + tn + fn) == {n_examples}
    precision, recall = tp / (tp + fp), tp / (tp + fn)
    expected_metrics = [
        precision,
        recall,
        (tp + tn) / n_examples,
        2 / (1 / precision + 1 / recall),
    ]
    for name, expected in zip(
        ["precision", "recall", "accuracy", "f1_score"], expected_metrics
    ):
        assert list(metrics[name]) == pytest.approx(list(expected.fillna(0))), name


def assert_valid_classifier_metrics(
    metrics: pd.DataFrame, n_examples: int, n_positives: int
) -> None:
    """Validate the metrics of classifiers that were each evaluated on all their examples."""
    assert_valid_confusion_metrics(metrics, n_examples)
    assert set(metrics.examples) == {n_examples}
    assert set(metrics.positives) == set(metrics.tp + metrics.fn) == {n_positives}
    assert metrics.roc_auc.between(0.5, 1).all()


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    expected = run_sql(data_dir, query)
    expected_types = [
        _SQL_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, expected_types)), result.dtypes
    assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return non_float_keys, [
        round(value, 7) for value in row if isinstance(value, float)
    ]


def _values_match(a: Any, b: Any) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def physical_plan(df: DataFrame) -> str:
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
