"""Test helpers for writing small tables, comparing results and collecting Spark metrics."""

import math
import random
import uuid
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from starcast.operators.frames import create_small_df
from starcast.sources.tables import RATINGS_SCHEMA, TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "map<string,string>": pa.map_(pa.string(), pa.string()),
}


class SimulatedStop(Exception):
    """Raised to simulate a job being killed."""


def stop(*args, **kwargs):
    raise SimulatedStop


def append_parquet_file(data_dir, table, rows):
    """Append the rows to a table's directory as a new Parquet file."""
    columns = (column.split() for column in TABLE_SCHEMAS[table].split(", "))
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path = Path(data_dir, f"{table}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    name = f"part-{len(list(path.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), path / name)


def shuffle_and_split(rows, n_splits):
    """Shuffle the rows with a fixed seed and split them round-robin into `n_splits` lists."""
    shuffled = random.Random(0).sample(list(rows), len(rows))
    return [shuffled[i::n_splits] for i in range(n_splits)]


def write_tables(data_dir, tables, files=1):
    """Write all tables to a data directory. Tables missing from `tables` are written empty."""
    for table in TABLE_SCHEMAS:
        for rows in shuffle_and_split(tables.get(table, []), files):
            append_parquet_file(data_dir, table, rows)
    return str(data_dir)


def add_file_positions(rows):
    """Prepend to each row an increasing `file_pos` that has gaps and can exceed 32 bits."""
    return [(i**3 * 1009 + i, *row) for i, row in enumerate(rows)]


def create_ratings_df(spark, rows):
    """A rating table of `(user_id, business_id, stars)` rows."""
    return create_small_df(spark, add_file_positions(rows), RATINGS_SCHEMA)


def create_delivery_df(spark, rows):
    """Create a delivery DataFrame from `(entity, line)` rows."""
    return create_small_df(
        spark, add_file_positions(rows), TABLE_SCHEMAS["delivery_lines"]
    )


def run_sql(data_dir, sql):
    """Run a DuckDB query with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection.sql(sql)


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def _sort_key(row):
    exact_key = [
        (value is None, "" if isinstance(value, float) else str(value)) for value in row
    ]
    return exact_key, [
        float(f"{value:.6g}") for value in row if isinstance(value, float)
    ]


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_rows(actual, expected):
    """Assert that two multisets of rows match, with a tolerance for float summation order."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def compute_rmse(predictions, stars):
    """Compute the RMSE, ignoring pairs where either value is missing."""
    return math.sqrt(
        np.nanmean((np.asarray(predictions, float) - np.asarray(stars, float)) ** 2)
    )


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def run_with_stage_metrics(spark, action):
    """Run an action and return its stage metrics (see `get_stage_metrics`)."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return get_stage_metrics(spark, job_group)


def get_stage_metrics(spark, job_group):
    """Return per-task `(shuffle records read, records written)` for each stage of a job group."""
    tracker = spark.sparkContext.statusTracker()
    jvm_sc = spark.sparkContext._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = []
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = jvm_sc.statusStore().taskList(stage_id, 0, 1000)
        metrics = [tasks.apply(i).taskMetrics().get() for i in range(tasks.size())]
        stages.append(
            [
                (m.shuffleReadMetrics().recordsRead(), _get_records_written(m))
                for m in metrics
            ]
        )
    return stages


def measure_shuffle_and_output_bytes(spark, action):
    """Run an action and return the sum of its shuffle write bytes and output bytes."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        jvm_sc.statusStore().lastStageAttempt, {i for job in jobs for i in job.stageIds}
    )
    return sum(stage.shuffleWriteBytes() + stage.outputBytes() for stage in stages)


def count_written_rows(stages):
    return sum(written for tasks in stages for _, written in tasks)


def _get_records_written(metrics):
    return (
        metrics.shuffleWriteMetrics().recordsWritten()
        + metrics.outputMetrics().recordsWritten()
    )


def count_shuffle_read_rows(stages):
    return sum(read for tasks in stages for read, _ in tasks)
