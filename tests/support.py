"""Helpers for building input tables, running jobs and comparing results."""

from __future__ import annotations

import bisect
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

import staycast
from staycast.jobs import discover_jobs
from staycast.models.risk_model import RiskModel
from staycast.operators.relational import create_small_df
from staycast.sources.files import SharedPath
from staycast.sources.schemas import TABLE_SCHEMAS

_SQL_PATHS = {path.stem: path for path in Path(staycast.__file__).parent.rglob("*.sql")}
SQL_FILES = {
    name: _SQL_PATHS[name] for name in sorted(_SQL_PATHS.keys() & discover_jobs())
}

PANEL_SQL = """
    SELECT * FROM staff_years
    QUALIFY row_number() OVER (PARTITION BY employee_id, yr ORDER BY seq DESC) = 1
"""
SCORES_SQL = """
    SELECT * FROM outside_scores
    QUALIFY row_number() OVER (PARTITION BY scorer, employee_id, yr ORDER BY score_id DESC) = 1
        AND score BETWEEN 0 AND 1
"""


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples and a flat DDL schema such as 'a int, b string'."""
    names = [column.split()[0] for column in schema.split(",")]
    return create_small_df(
        spark, [dict(zip(names, row, strict=True)) for row in rows], schema
    )


def add_rows(data_dir: Path | str, **tables: Sequence[Mapping] | pa.Table) -> str:
    """Append one Parquet file to each named table. Columns missing from a record are null."""
    for name, rows in tables.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        schema = to_arrow_schema(TABLE_SCHEMAS[name])
        table = (
            rows if isinstance(rows, pa.Table) else pa.Table.from_pylist(rows, schema)
        )
        # Write, then rename atomically, so a running stream never reads a partial file.
        pq.write_table(table, table_dir / "_arriving")
        (table_dir / "_arriving").rename(
            table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        )
    return str(data_dir)


def run_in_parallel(tasks: Mapping[str, Callable[[], object]]) -> dict[str, Future]:
    """Run tasks concurrently, since small Spark jobs mostly wait. `result()` raises any errors."""
    with ThreadPoolExecutor(8) as pool:
        return {name: pool.submit(task) for name, task in tasks.items()}


@contextmanager
def stopped_before(marker: str) -> Iterator[None]:
    """Inject a failure before any commit to a path containing `marker`; the block must raise it."""
    create_json = SharedPath.create_json

    def create_or_fail(path: SharedPath, content: object) -> None:
        if marker in str(path):
            raise RuntimeError("stopped on purpose")
        create_json(path, content)

    with mock.patch.object(SharedPath, "create_json", create_or_fail):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def make_row_scorer(model: RiskModel) -> Callable[[Mapping[str, float]], float]:
    """Return a function that scores one employee's complete feature set without a Spark query."""
    bucketizer, *_, tree_model = model.classifier.stages
    splits = dict(zip(model.inputs, bucketizer.getSplitsArray()))

    def score_row(features: Mapping[str, float]) -> float:
        bins = [
            bisect.bisect_right(splits[name], features[name]) - 1 for name in splits
        ]
        return float(tree_model.predictProbability(Vectors.dense(bins))[1])

    return score_row


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC as the fraction of all (positive, negative) pairs ranked correctly."""
    margins = np.subtract.outer(
        scores[labels == 1].to_numpy(), scores[labels == 0].to_numpy()
    )
    return float((np.sign(margins).mean() + 1) / 2)


def f15(labels: pd.Series, predicted: pd.Series | bool) -> float:
    """Compute the F-beta score with beta = 1.5."""
    actual = labels == 1
    predicted = pd.Series(predicted, labels.index).astype(bool)
    tp = (actual & predicted).sum()
    fp = (~actual & predicted).sum()
    fn = (actual & ~predicted).sum()
    return 13 * tp / (13 * tp + 9 * fn + 4 * fp) if tp else 0.0


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance."""
    actual_rows = sorted(
        to_tuples(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(
    result: DataFrame | pa.Table, job_name: str, data_dir: str
) -> None:
    """Assert that the columns, types and rows match the output of the job's SQL file."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(SQL_FILES[job_name].read_text(encoding="utf-8"), data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(to_tuples(actual), to_tuples(expected))


def _sort_key(row: Sequence) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [f"{value:.6f}" for value in row if isinstance(value, float)]


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
