"""Helpers for building small test inputs and comparing results."""

import json
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from varve.sources.inputs import CHANGE_FEED, USER_LANDING
from varve.sources.locations import Location

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(day_of_month: float) -> datetime:
    """Return the timestamp for a day in January 2025. Fractional days set the time of day."""
    return datetime(2024, 12, 31) + timedelta(days=day_of_month)


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows and a flat DDL schema."""
    fields = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in (column.split() for column in schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(fields.names, row, strict=True)) for row in rows], fields
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from rows and a flat DDL schema."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def landed(
    seq: int,
    user_id: str,
    event_day: float,
    partner: object = 1,
    kind: str = "U",
    delay: float = 0,
) -> tuple:
    """Build a landing row, with its own source file, for a change on the given day."""
    payload = "{}" if kind == "D" else json.dumps({"partner_id": partner})
    return (
        seq,
        user_id,
        kind,
        str(day(event_day)),
        payload,
        f"file-{seq}",
        day(event_day + delay),
    )


def landing(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a landing zone DataFrame from ``landed`` rows."""
    return make_df(spark, USER_LANDING.schema, rows)


def make_change_record(
    seq: int,
    user_id: str,
    event_day: float,
    partner: object = 1,
    event: str | None = "MODIFY",
) -> tuple:
    """Build a CDC record in its own batch, received on the given day."""
    key = {"user_id": {"S": user_id}}
    new_image = (
        None
        if event == "REMOVE"
        else json.dumps(key | {"partner_id": {"S": str(partner)}})
    )
    return (
        seq,
        seq,
        day(event_day),
        day(event_day),
        event,
        json.dumps(key),
        new_image,
        None,
    )


def feed(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a change feed DataFrame from ``make_change_record`` rows."""
    return make_df(spark, CHANGE_FEED.schema, rows)


def make_batch_body(*changes: tuple) -> str:
    """Serialize ``(sequence number, user ID, partner)`` changes as a batch in the DynamoDB Streams wire format."""
    images = (
        (seq, {"user_id": {"S": user_id}, "partner_id": {"S": str(partner)}})
        for seq, user_id, partner in changes
    )
    stream_records = (
        {"SequenceNumber": str(seq), "NewImage": image} for seq, image in images
    )
    return json.dumps(
        {
            "Records": [
                {"eventName": "MODIFY", "dynamodb": record} for record in stream_records
            ]
        }
    )


@contextmanager
def failure_in(
    target: object, name: str, should_fail: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Inject a failure into calls matching ``should_fail`` and assert that the block raises it."""
    original = getattr(target, name)

    def inject_failure(*args, **kwargs):
        if should_fail(*args):
            raise OSError("failure made up for the test")
        return original(*args, **kwargs)

    with patch.object(target, name, inject_failure), pytest.raises(
        Exception, match="failure made up for the test"
    ):
        yield


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Set a Spark config value for the duration of the block and unset it on exit."""
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def list_data_files(folder: Location) -> set[str]:
    """Return the names of the non-hidden files under a directory."""
    return set(folder.files())


def count_rows_on_disk(folder: Location) -> int:
    """Count the rows in all Parquet files under a directory, including superseded ones."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(folder.path).rglob("*.parquet")
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def shuffles_of_writes(
    folder: Location, method: str = "parquet"
) -> Iterator[list[int]]:
    """Record the number of shuffles in the plan of each write to ``folder`` or its subdirectories within the block."""
    shuffle_counts = []
    original_write = getattr(DataFrameWriter, method)

    def count_shuffles_and_write(writer, path):
        if f"{path}/".startswith(f"{folder.path}/"):
            shuffle_counts.append(
                len(
                    re.findall(
                        r"^\(\d+\) Exchange",
                        get_physical_plan(writer._df),
                        re.MULTILINE,
                    )
                )
            )
        original_write(writer, path)

    with patch.object(DataFrameWriter, method, count_shuffles_and_write):
        yield shuffle_counts


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(sql).to_arrow_table()


def read_records(data_dir: str, table: str) -> list[dict]:
    """Read all rows of an input table as dictionaries."""
    return run_sql(f"FROM {table}", data_dir).to_pylist()


def run_queries(
    spark: SparkSession, data_dir: str, queries: Iterable[Callable]
) -> dict[Callable, Future]:
    """Return a completed future for each query. Queries run concurrently because small inputs leave cores idle."""
    with ThreadPoolExecutor(6) as pool:
        return {
            query: pool.submit(lambda query=query: query(spark, data_dir).toArrow())
            for query in queries
        }


def to_tuples(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Convert a DataFrame, Arrow table or iterable of rows to a list of tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return (
        [tuple(row.values()) for row in rows.to_pylist()]
        if isinstance(rows, pa.Table)
        else list(rows)
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that both results contain the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        Counter(map(_to_comparable, to_tuples(rows))) for rows in (actual, expected)
    )
    extra = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    if extra or missing:
        samples = [str(sorted(rows, key=str)[:3])[:2000] for rows in (extra, missing)]
        raise AssertionError(
            f"{len(extra)} extra: {samples[0]}\n{len(missing)} missing: {samples[1]}"
        )


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that a result matches the columns, types and rows returned by the SQL query."""
    expected = run_sql(sql, data_dir)
    assert [(c.name, c.type.id) for c in actual.schema] == [
        (c.name, c.type.id) for c in expected.schema
    ]
    assert_same_rows(actual, expected)


def _to_comparable(value):
    if isinstance(value, float):
        return f"{value:.11g}"
    if isinstance(value, dict):
        return _to_comparable(list(value.values()))
    return (
        tuple(map(_to_comparable, value)) if isinstance(value, list | tuple) else value
    )
