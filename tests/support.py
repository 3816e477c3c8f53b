"""Helpers to build small inputs and to compare results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession

from tests.awkward_tables import ARROW_TYPES_BY_NAME
from visadocket.operators.enrich import enrich
from visadocket.operators.joins import BROADCAST_LIMIT_SETTING
from visadocket.schema import STORED_TYPES, to_ddl
from visadocket.session import session_defaults
from visadocket.sources.filesystem import FileSystem
from visadocket.sources.tables import TABLE_TYPES

CRASH_MESSAGE = "simulated crash"


def make_df(
    spark: SparkSession, column_types: Mapping[str, str], rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the given column types, filling missing values with null."""
    schema = pa.schema(
        {name: ARROW_TYPES_BY_NAME[dtype] for name, dtype in column_types.items()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), schema), to_ddl(column_types)
    )


def filings(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame of enriched filings."""
    return enrich(make_df(spark, STORED_TYPES, rows))


def release_rows(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame of raw worksheet rows, defaulting to release 1 and sequential row IDs."""
    rows_with_ids = (
        {"row_id": row_id, "release_id": 1, **row} for row_id, row in enumerate(rows)
    )
    return make_df(spark, TABLE_TYPES["release_rows"], rows_with_ids)


def evaluate(
    spark: SparkSession, expression: Column, dtype: str, values: Iterable[Any]
) -> list:
    """Evaluate ``expression`` on a column ``x`` containing ``values`` and return the results."""
    df = make_df(spark, {"x": dtype}, ({"x": value} for value in values))
    return [row[0] for row in df.select(expression).collect()]


def tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only ``columns``."""
    return sort_rows(map(tuple, rows.selectExpr(*(columns or ["*"])).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Floats are compared last because their rounding may differ."""

    def sort_key(row: tuple) -> list:
        exact_keys = [
            (False, 0) if v is None or isinstance(v, float) else (True, v) for v in row
        ]
        return exact_keys + [
            (True, v) if isinstance(v, float) and v == v else (False, 0) for v in row
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], rel: float = 1e-9
) -> None:
    """Assert that the rows match in any order, comparing floats with relative tolerance ``rel``."""

    def values_match(a: Any, b: Any) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12) or (a != a and b != b)
        return a == b

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert all(
            values_match(a, b) for a, b in zip(row, expected_row, strict=True)
        ), f"{row} != {expected_row}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(result_df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that ``result_df`` has the columns and rows that DuckDB returns for ``statement``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(statement)
        assert sorted(result_df.columns) == sorted(expected.columns)
        assert_same_rows(
            tuples(result_df), expected.select(*result_df.columns).fetchall()
        )


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


def override_broadcast_limit(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager:
    """Temporarily disable automatic broadcast joins and cap size-checked broadcasts at ``max_bytes``."""
    auto_broadcast_key = "spark.sql.autoBroadcastJoinThreshold"
    return session_defaults(
        spark, {BROADCAST_LIMIT_SETTING: str(max_bytes), auto_broadcast_key: "-1"}
    )


@contextmanager
def crash_before_publishing(manifest: str) -> Iterator[None]:
    """Inject and expect a crash after a commit writes its rows but before it publishes its manifest."""
    original_publish = FileSystem.publish_text

    def publish_or_crash(fs: FileSystem, path: str, text: str) -> None:
        if path.endswith(manifest):
            raise RuntimeError(CRASH_MESSAGE)
        original_publish(fs, path, text)

    with patch.object(FileSystem, "publish_text", publish_or_crash):
        with pytest.raises(Exception, match=CRASH_MESSAGE):
            yield


def fail_first_task_attempt(rows: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it emits one batch."""

    def yield_or_fail(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("simulated loss of an executor")

    struct_df = rows.selectExpr("struct(*) AS row")
    return struct_df.mapInArrow(yield_or_fail, struct_df.schema).select("row.*")
