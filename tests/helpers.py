"""Helpers for building small test inputs and comparing results."""

import importlib
import importlib.util
import math
import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from tillworks.plans.registry import JOBS
from tillworks.sources.schemas import INPUT_COLUMNS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(3,2)": pa.decimal128(3, 2),
    "decimal(38,4)": pa.decimal128(38, 4),
}


def _to_arrow_table(columns, rows):
    """Build an Arrow table from tuples or dicts. Missing keys become null; dates and decimals may be strings."""
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    string_values = {
        name: [None if row.get(name) is None else str(row[name]) for row in records]
        for name in columns
    }
    return pa.table(
        {
            name: pa.array(string_values[name], pa.string()).cast(_ARROW_TYPES[dtype])
            for name, dtype in columns.items()
        }
    )


def create_df(spark, schema, rows):
    """Create a DataFrame. ``schema`` is an input table name or a DDL string such as ``"a int, b string"``."""
    columns = INPUT_COLUMNS.get(schema) or dict(
        field.split(" ") for field in schema.split(", ")
    )
    spark_schema = StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
    )
    return spark.createDataFrame(_to_arrow_table(columns, rows), spark_schema)


def write_input_tables(folder, **tables):
    """Write all input tables as Parquet files. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, columns in INPUT_COLUMNS.items():
        pq.write_table(
            _to_arrow_table(columns, tables.pop(name, [])), f"{folder}/{name}.parquet"
        )
    assert not tables, f"unknown tables {list(tables)}"
    return str(folder)


def append_stream_file(folder, table, rows):
    """Add a Parquet file to a streaming source directory."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(INPUT_COLUMNS[table], rows),
        f"{folder}/part-{len(list(Path(folder).iterdir())):03d}.parquet",
    )


def read_input_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir, sql):
    """Run ``sql`` in DuckDB against the tables it references in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in sql:
                connection.register(table_path.stem, pq.read_table(table_path))
        return connection.sql(sql).to_arrow_table()


def get_reference_sql(job):
    """Return the job's reference SQL query, or None if it has none."""
    module = f"{JOBS[job].__module__}_sql"
    return (
        getattr(importlib.import_module(module), job.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


def _collect_as_arrow(result):
    return result if isinstance(result, pa.Table) else result.toArrow()


def records(result):
    return _collect_as_arrow(result).to_pylist()


def _sort_key(row):
    non_float_key = [
        (value is None, repr(value))
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return non_float_key, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else str(value is None)
        for value in row
    ]


def rows(result):
    """Collect the rows as tuples in a deterministic order."""
    return sorted((tuple(row.values()) for row in records(result)), key=_sort_key)


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(result, expected):
    """Assert that the rows match in any order, comparing doubles with a tolerance of 1e-9."""
    actual_rows = rows(result)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"got {got}, expected {want}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result, data_dir, sql):
    actual = _collect_as_arrow(result)
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    for got, want in zip(actual.schema, expected.schema):
        assert got.type == want.type or pa.types.is_list(
            got.type
        ), f"{got.name} is {got.type}, not {want.type}"
    assert_rows_equal(actual, rows(expected))


@contextmanager
def task_loads(spark):
    """Yield a list that is filled on exit with the input and shuffle records read by each task in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    read_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield read_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    for stage in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        tasks = jvm_sc.statusStore().taskList(stage, 0, 10_000)
        for metrics in (
            tasks.apply(i).taskMetrics().get() for i in range(tasks.size())
        ):
            read_counts.append(
                (
                    metrics.inputMetrics().recordsRead(),
                    metrics.shuffleReadMetrics().recordsRead(),
                )
            )
