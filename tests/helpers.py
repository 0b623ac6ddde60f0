"""Helpers for building small test inputs and comparing results regardless of row order."""

from __future__ import annotations

import math
import os
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from brackish import schemas
from brackish.sql_specs import load_sql_spec

TABLES = (
    schemas.WQP_RESULTS,
    schemas.WQP_SITES,
    schemas.BUZZARDS_SAMPLES,
    schemas.CHESAPEAKE_RESULTS,
    schemas.RIDOH_RESULTS,
    schemas.PROVIDER_STATIONS,
    schemas.OBSERVATION_ARCHIVE,
    schemas.NWIS_CATALOG,
    schemas.NWIS_DAILY,
    schemas.PARAMETER_DICTIONARY,
    schemas.FACILITY_SNAPSHOTS,
    schemas.LANDED_FILES,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}


def sample_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def arrow_table(schema: schemas.Schema, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from mappings. Omitted columns are null; `row_id` counts from 1."""
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in schema.items()}
    )
    return pa.Table.from_pylist(
        [{"row_id": i, **row} for i, row in enumerate(rows, 1)], arrow_schema
    )


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema of the form "name type, name type"."""
    schema = dict(column.split() for column in ddl.split(","))
    table = arrow_table(schema, (dict(zip(schema, row)) for row in rows))
    return spark.createDataFrame(table, schemas.to_ddl(schema))


def make_table_df(
    spark: SparkSession, table: schemas.Table, columns: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame with the table's full schema from values for the named columns."""
    data = arrow_table(table.schema, (dict(zip(columns.split(), row)) for row in rows))
    return spark.createDataFrame(data, schemas.to_ddl(table.schema))


def write_table(directory: Path, table: schemas.Table, rows: Iterable[Mapping]) -> None:
    pq.write_table(arrow_table(table.schema, rows), directory / f"{table.name}.parquet")


def write_files(directory: Path, files: Mapping[str, str | bytes | None]) -> None:
    for name, body in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            body if isinstance(body, bytes) else (body or "").encode()
        )


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def spec_rows(
    data_dir: str, name: str, query: str = "SELECT * FROM spec"
) -> list[tuple]:
    """Return the rows of `query`, with the named SQL specification available as the CTE `spec`."""
    return collect_rows(
        query_duckdb(data_dir, f"WITH spec AS ({load_sql_spec(name)}) {query}")
    )


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(result: DataFrame | Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, counting duplicates, with a tolerance for doubles."""
    actual = collect_rows(result) if isinstance(result, DataFrame) else result
    unmatched: dict[tuple, list[tuple]] = {}
    for row in sorted(map(tuple, expected), key=_doubles):
        unmatched.setdefault(_without_doubles(row), []).append(row)
    unexpected = []
    for row in sorted(map(tuple, actual), key=_doubles):
        candidates = unmatched.get(_without_doubles(row), [])
        match_index = next(
            (i for i, other in enumerate(candidates) if _doubles_are_close(row, other)),
            None,
        )
        if match_index is None:
            unexpected.append(row)
        else:
            del candidates[match_index]
    missing = [row for rows in unmatched.values() for row in rows]
    assert not unexpected and not missing, (
        f"{len(unexpected)} rows too many, such as {unexpected[:3]}; "
        f"{len(missing)} lacking, such as {missing[:3]}"
    )


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    actual = df.toArrow()
    expected = query_duckdb(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows(collect_rows(actual), collect_rows(expected))


def final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of Spark metrics for the block, populated on exit.

    The keys are `jobs`, `tasks`, `rows_read`, `bytes_shuffled` and `bytes_held` (the peak
    execution memory that tasks used for sorts, joins and aggregations).
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jvm_sc = spark._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = [*map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))]
    metrics["jobs"] = len(jobs)
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            rows_read=stage.inputRecords(), bytes_shuffled=stage.shuffleWriteBytes()
        )
        metrics.update(
            tasks=stage.numCompleteTasks(), bytes_held=stage.peakExecutionMemory()
        )


def _doubles(row: tuple) -> list[float]:
    return [cell for cell in row if isinstance(cell, float)]


def _without_doubles(row: tuple) -> tuple:
    return tuple(float if isinstance(cell, float) else cell for cell in row)


def _doubles_are_close(row: tuple, other: tuple) -> bool:
    pairs = zip(_doubles(row), _doubles(other))
    return all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for a, b in pairs)
