"""Staging: transform landed envelopes into a typed change log with one row per key and second.

The load strategies differ in how they handle late-arriving rows:

* ``refresh_staging`` does a full refresh, including late rows.
* ``extend_staging`` appends only rows newer than the table's high-water mark, so it drops late ones.
* ``merge_staging`` upserts rows in any order; its table also stores each row's arrival order.
* ``overwrite_touched_days`` rebuilds the daily partitions affected by new rows.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    substring_index,
    when,
)

from varve.execution import cached, run_concurrently, with_column_once
from varve.functions.json_values import member_texts
from varve.functions.keys import hash_key
from varve.functions.times import format_stamp, instant, parse_stamp, week_start
from varve.operators.quality import (
    ColumnSpec,
    contract_schema,
    require_schema,
    require_tests_pass,
)
from varve.operators.scd import latest_per_key
from varve.plans.entity import USERS, Entity, id_type
from varve.plans.lake import Lake
from varve.sources.tables import Table
from varve.sources.zones import Zone

log = logging.getLogger(__name__)


class InvalidRows(ValueError):
    """Raised when landing rows fail validation in a strict load."""


@dataclass(frozen=True)
class ValidatedLanding:
    """Valid and rejected rows, parsed once and cached for multiple writes, with their approximate week count."""

    changes: DataFrame
    rejects: DataFrame
    week_count: int


def with_attributes(df: DataFrame, entity: Entity) -> DataFrame:
    """Add the tracked attributes and ``failed_column``, naming a malformed payload or the first invalid attribute."""
    payload = col(entity.payload)
    raw_values = col("_texts")
    typed = df.withColumn("_texts", member_texts(payload)).withColumns(
        {
            attribute.name: attribute.value(payload, raw_values)
            for attribute in entity.attributes
        }
    )
    failed = when(payload.isNotNull() & raw_values.isNull(), entity.payload)
    for attribute in entity.attributes:
        if not attribute.lenient:
            failed = failed.when(
                isnull(attribute.name) & attribute.is_present(payload, raw_values),
                attribute.name,
            )
    return typed.select(
        *df.columns, *entity.attribute_names, failed.alias("failed_column")
    )


def validate_rows(landing: DataFrame, entity: Entity = USERS) -> DataFrame:
    """Return every landing row with its typed values and ``failed_column``, the first invalid column, if any."""
    typed = with_attributes(landing, entity).withColumns(_envelope_columns())
    failed = (
        when(isnull(entity.key), entity.key)
        .when(isnull("cdc_type"), "cdc_type")
        .when(isnull("updated_at"), "processing_timestamp")
        .otherwise(col("failed_column"))
    )
    return with_column_once(typed, "failed_column", failed)


def valid_changes(landing: DataFrame, entity: Entity = USERS) -> DataFrame:
    """Return the valid, typed rows with their arrival columns. Several may still share a key and timestamp."""
    return _select_valid(validate_rows(landing, entity), entity)


def deduplicate_changes(changes: DataFrame, entity: Entity = USERS) -> DataFrame:
    """Deduplicate changes by key and timestamp, keeping the last to arrive."""
    return latest_per_key(changes, [entity.key, "updated_at"], entity.arrival)


def staged_changes(landing: DataFrame, entity: Entity = USERS) -> DataFrame:
    """Build the deduplicated change log from the landing rows without writing it."""
    return deduplicate_changes(valid_changes(landing, entity), entity)


def change_id(entity: Entity) -> Column:
    """Return the staging id of a typed change, a hash of its key and timestamp."""
    return hash_key(entity.key, format_stamp(col("updated_at"))).alias(entity.change_id)


def staging_rows(
    changes: DataFrame, entity: Entity, loaded_at: datetime, keep_arrival: bool = False
) -> DataFrame:
    """Project deduplicated changes onto the staging columns and validate the schema against the contract."""
    arrival_cols = entity.arrival if keep_arrival else ()
    df = changes.select(
        change_id(entity),
        *entity.change_columns,
        instant(loaded_at).alias("loaded_at"),
        *arrival_cols,
    )
    _require_contract(df, entity, arrival_cols)
    return df


def unvalidated_rows(
    landing: DataFrame, entity: Entity, loaded_at: datetime
) -> DataFrame:
    """Add the columns covered by the staging tests to all landing rows, without validating or deduplicating."""
    return landing.withColumns(
        {
            **_envelope_columns(),
            entity.change_id: hash_key(entity.key, "processing_timestamp"),
            "loaded_at": instant(loaded_at),
        }
    )


@contextmanager
def checked_landing(
    landing: DataFrame, entity: Entity, strict: bool = False
) -> Iterator[ValidatedLanding]:
    """Parse and cache the rows once for both staging and quarantine. Raw payloads are kept only for invalid rows.

    Raises:
        InvalidRows: If ``strict`` and any row is invalid.
    """
    validated = validate_rows(landing, entity).withColumns(
        {
            name: when(isnotnull("failed_column"), col(name))
            for name in (entity.payload, "processing_timestamp")
        }
    )
    with cached(validated):
        distinct_weeks = approx_count_distinct(week_start(col("updated_at")))
        total, invalid, week_count = validated.agg(
            count("*"), count("failed_column"), distinct_weeks
        ).first()
        log.info("checked %d landing rows, %d invalid", total, invalid)
        if strict and invalid:
            raise InvalidRows(f"{invalid} of {total} landing rows cannot be typed")
        yield ValidatedLanding(
            _select_valid(validated, entity),
            _select_rejected(validated, entity),
            week_count,
        )


def quarantine_rejects(landing: DataFrame, lake: Lake, strict: bool = False) -> None:
    """Quarantine the invalid rows without staging the valid ones. If ``strict``, raise on any invalid row."""
    rejects = _select_rejected(validate_rows(landing, lake.entity), lake.entity)
    if strict and not rejects.isEmpty():
        raise InvalidRows("some landing rows cannot be typed")
    lake.quarantine.insert_new(rejects)


def refresh_staging(
    landing: DataFrame, lake: Lake, loaded_at: datetime, strict: bool = False
) -> None:
    """Rebuild the staging and quarantine tables from the whole landing zone."""
    with checked_landing(landing, lake.entity, strict) as validated:
        df = staging_rows(
            deduplicate_changes(validated.changes, lake.entity), lake.entity, loaded_at
        )
        run_concurrently(
            lake.spark,
            lambda: lake.staging.replace(df, week_count=validated.week_count),
            lambda: lake.quarantine.replace(validated.rejects),
        )


def extend_staging(
    landing: DataFrame, lake: Lake, loaded_at: datetime, strict: bool = False
) -> None:
    """Append the rows strictly newer than the table's high-water mark, or all rows if it has none.

    Every input row is validated regardless of its timestamps, so pass only new rows. Replayed rows have no effect.
    """
    watermark = high_water_mark(lake.staging)
    with checked_landing(landing, lake.entity, strict) as validated:
        df = staging_rows(
            deduplicate_changes(newer_than(validated.changes, watermark), lake.entity),
            lake.entity,
            loaded_at,
        )
        lake.staging.require_columns(df)
        # Ids are derived from the timestamp, so these cannot exist yet and an append is equivalent to an upsert.
        run_concurrently(
            lake.spark,
            lambda: lake.staging.append(df, validated.week_count),
            lambda: lake.quarantine.insert_new(validated.rejects),
        )


def merge_staging(changes: DataFrame, lake: Lake, loaded_at: datetime) -> None:
    """Upsert valid changes of any age. An existing row is replaced only by one that arrived later."""
    df = staging_rows(
        deduplicate_changes(changes, lake.entity),
        lake.entity,
        loaded_at,
        keep_arrival=True,
    )
    lake.staging.upsert(df, newest_by=lake.entity.arrival)


def load_increment(df: DataFrame, lake: Lake) -> None:
    """Upsert rows that were staged elsewhere, matching their columns by name.

    Raises:
        SchemaMismatch: If the schema differs from the contract or the existing table. Nothing is written.
    """
    _require_contract(df, lake.entity)
    lake.staging.upsert(df)


def validate_staging(lake: Lake) -> None:
    """Run the column tests on the whole staging table, and raise if any fails."""
    require_tests_pass(lake.staging.read(), lake.entity.staging_contract)


def daily_staging(lake: Lake) -> Zone:
    """Return the staging table maintained by ``overwrite_touched_days``, partitioned by ``change_date``."""
    schema_ddl = contract_schema(lake.entity.staging_contract).toDDL()
    return Zone(
        lake.root / "staging" / f"{lake.entity.name}_cdc_daily",
        schema_ddl,
        ["change_date"],
    )


def overwrite_touched_days(
    landing: DataFrame, new_rows: DataFrame, lake: Lake, loaded_at: datetime
) -> None:
    """Rebuild only the daily partitions that have a valid row in ``new_rows``, using all of ``landing``."""
    entity = lake.entity
    timestamp = col("processing_timestamp")
    change_date = col("updated_at").cast("date").cast("string")
    days = sorted(
        row[0]
        for row in valid_changes(new_rows, entity)
        .select(change_date)
        .distinct()
        .collect()
    )
    if not days:
        return
    in_range = timestamp.between(days[0], f"{days[-1]} 23:59:59")
    affected_rows = landing.where(
        in_range & substring_index(timestamp, " ", 1).isin(days)
    )
    df = staging_rows(
        staged_changes(affected_rows, entity), entity, loaded_at
    ).withColumn("change_date", change_date)
    table = daily_staging(lake)
    table.overwrite_partitions(table.by_partition(df))


def high_water_mark(table: Table) -> datetime | None:
    """Return a model table's max ``updated_at``, read from its last non-empty week; None if missing or empty."""
    for week in reversed(table.weeks()):
        if (
            latest_row := table.read_weeks([week])
            .select("updated_at")
            .orderBy(desc("updated_at"))
            .first()
        ):
            return latest_row.updated_at
    return None


def newer_than(changes: DataFrame, watermark: datetime | None) -> DataFrame:
    """Return the changes strictly after ``watermark``, or all of them if it is None."""
    return (
        changes
        if watermark is None
        else changes.where(col("updated_at") > instant(watermark))
    )


def _envelope_columns() -> dict[str, Column]:
    return {
        "event_type": col("cdc_type"),
        "updated_at": parse_stamp(col("processing_timestamp")),
    }


def _select_valid(validated: DataFrame, entity: Entity) -> DataFrame:
    return validated.where("failed_column is null").select(
        *entity.change_columns, *entity.arrival
    )


def _select_rejected(validated: DataFrame, entity: Entity) -> DataFrame:
    columns = [
        *entity.arrival,
        "failed_column",
        *entity.envelope,
        "file_path",
        "landed_at",
    ]
    return validated.where("failed_column is not null").select(columns)


def _require_contract(
    df: DataFrame, entity: Entity, arrival_cols: Sequence[str] = ()
) -> None:
    contract = [
        *entity.staging_contract,
        *(ColumnSpec(name, id_type(name)) for name in arrival_cols),
    ]
    require_schema(df.schema, contract_schema(contract), "the staging contract")
