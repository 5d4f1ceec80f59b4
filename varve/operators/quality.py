"""Schema contracts and column tests."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType


class SchemaMismatch(ValueError):
    """Rows whose columns were added, dropped, renamed or retyped; ``columns`` names them."""

    def __init__(self, subject: str, columns: Sequence[str]):
        super().__init__(
            f"columns extra, missing or retyped for {subject}: {', '.join(columns)}"
        )
        self.columns = list(columns)


class FailedTests(ValueError):
    """Stored rows that fail their column tests."""


@dataclass(frozen=True)
class ColumnSpec:
    """One declared column: its name, its SQL type and the tests that its values must pass."""

    name: str
    type: str
    not_null: bool = False
    unique: bool = False


def contract_schema(contract: Sequence[ColumnSpec]) -> StructType:
    """The schema that a list of declared columns stands for."""
    return StructType.fromDDL(
        ", ".join(f"`{column.name}` {column.type}" for column in contract)
    )


def require_schema(actual: StructType, expected: StructType, subject: str) -> None:
    """Raise ``SchemaMismatch`` unless both have the same names and types; order and nullability are free."""

    def columns(schema: StructType) -> set[tuple[str, str]]:
        return {(column.name, column.dataType.simpleString()) for column in schema}

    problems = sorted({name for name, _ in columns(actual) ^ columns(expected)})
    if problems:
        raise SchemaMismatch(subject, problems)


def run_column_tests(rows: DataFrame, contract: Sequence[ColumnSpec]) -> DataFrame:
    """Run every declared test, and report one row for each.

    ``failures`` counts the null rows, or the values that occur more than once; ``failing_rows`` counts the
    rows behind them. All not-null tests share one pass over the rows.
    """
    reports = [
        _count_duplicates(rows, column.name) for column in contract if column.unique
    ]
    nulls = {
        column.name: count_if(isnull(column.name))
        for column in contract
        if column.not_null
    }
    if nulls:
        outcomes = [
            _test_result_struct("not_null", name, count, count)
            for name, count in nulls.items()
        ]
        reports.append(rows.agg(array(*outcomes).alias("outcomes")))
    if not reports:
        raise ValueError("the contract declares no tests")
    report = reduce(DataFrame.unionByName, reports).select(inline("outcomes"))
    return report.withColumn("passed", col("failures") == 0)


def require_tests_pass(rows: DataFrame, contract: Sequence[ColumnSpec]) -> None:
    """Run every declared test, and raise ``FailedTests`` naming all that fail.

    Texts whose hashes differ are different too, so the texts themselves are shuffled only if their hashes fail.
    """
    texts = [
        column.name for column in contract if column.unique and column.type == "string"
    ]
    hashed = rows.withColumns(
        {name: when(isnotnull(name), xxhash64(name)) for name in texts}
    )
    if run_column_tests(hashed, contract).where("not passed").isEmpty():
        return
    failed = run_column_tests(rows, contract).where("not passed").collect()
    if failed:
        raise FailedTests(
            "; ".join(
                sorted(f"{t.test_name}({t.column_name}): {t.failures}" for t in failed)
            )
        )


def _count_duplicates(rows: DataFrame, name: str) -> DataFrame:
    copies = (
        rows.where(isnotnull(name)).groupBy(name).agg(F.count("*").alias("_copies"))
    )
    outcome = _test_result_struct(
        "unique", name, F.count("*"), coalesce(F.sum("_copies"), lit(0))
    )
    return copies.where("_copies > 1").agg(array(outcome).alias("outcomes"))


def _test_result_struct(
    test: str, column: str, failures: Column, failing_rows: Column
) -> Column:
    return struct(
        lit(test).alias("test_name"),
        lit(column).alias("column_name"),
        failures.alias("failures"),
        failing_rows.alias("failing_rows"),
    )
