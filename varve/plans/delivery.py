"""Deliver envelope lines, either as raw text to the JSON zone or parsed to the Parquet zone."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get_json_object,
    isnotnull,
    isnull,
    lit,
    octet_length,
    when,
)

from varve.execution import cached, run_concurrently, with_column_once
from varve.functions.json_values import (
    as_string,
    is_blank,
    get_member,
    starts_with_object,
    parse_strict,
    quote_json_string,
)
from varve.functions.times import DATE_PARTS, date_parts
from varve.plans.entity import LINE_IDS, USERS, Entity
from varve.plans.lake import Lake
from varve.sources.zones import Zone

# Target file size for each destination, measured in bytes of input text.
FILE_BYTES = {"json": 1024**2, "parquet": 64 * 1024**2, "error": 64 * 1024**2}


def destinations(lake: Lake) -> dict[str, Zone]:
    """Map each destination name to its zone."""
    return {
        "json": lake.json_zone,
        "parquet": lake.parquet_zone(*LINE_IDS),
        "error": lake.line_errors,
    }


def route_lines(lines_df: DataFrame, entity: Entity = USERS) -> DataFrame:
    """Assign each line a ``destination``, with envelope columns for ``parquet`` and a ``reason`` for ``error``.

    The JSON sink accepts any single-line text. The Parquet sink accepts strict JSON objects and extracts
    the envelope fields without validating their values; validation happens in staging.
    """
    text = col("line_text")
    sink = col("sink")
    parsed_json = col("_value")
    json_sink_error = when(text.isNull(), "empty").when(
        text.contains("\n") | text.contains("\r"), "line_break"
    )
    parquet_sink_error = (
        when(is_blank(text), "empty")
        .when(parsed_json.isNull(), "malformed")
        .when(~starts_with_object(text), "not_object")
    )
    reason = (
        when(sink == "json", json_sink_error)
        .when(sink == "parquet", parquet_sink_error)
        .otherwise("unknown_sink")
    )
    parsed_df = lines_df.withColumn(
        "_value", parse_strict(when(sink == "parquet", text))
    )
    return with_column_once(parsed_df, "reason", reason).select(
        *lines_df.columns,
        "reason",
        when(isnull("reason"), sink).otherwise("error").alias("destination"),
        *(
            as_string(get_member(parsed_json, name)).alias(name)
            for name in entity.envelope
            if name != entity.payload
        ),
        _member_text(parsed_json, text, entity.payload).alias(entity.payload),
    )


def measure_lines(lines_df: DataFrame, entity: Entity) -> DataFrame:
    """Route lines and add ``line_bytes``, including the newline. Set ``line_text`` to null for Parquet lines."""
    return route_lines(lines_df, entity).withColumns(
        {
            "line_bytes": coalesce(octet_length("line_text"), lit(0)) + 1,
            "line_text": when(col("destination") != "parquet", col("line_text")),
        }
    )


def write_lines[T](
    routed_df: DataFrame, lake: Lake, write_fn: Callable[[Zone, DataFrame, int], T]
) -> dict[str, T]:
    """Call ``write_fn`` per non-empty destination with its zone, its rows with date columns, and the rows per file."""

    def write_destination(destination: str, mean_line_bytes: float) -> tuple[str, T]:
        destination_df = routed_df.where(col("destination") == destination).withColumns(
            date_parts(col("arrived_at"))
        )
        rows_per_file = max(1, round(FILE_BYTES[destination] / mean_line_bytes))
        return destination, write_fn(
            destinations(lake)[destination], destination_df, rows_per_file
        )

    with cached(routed_df):
        destination_stats = routed_df.groupBy("destination").avg("line_bytes").collect()
        return dict(
            run_concurrently(
                lake.spark,
                *(partial(write_destination, *row) for row in destination_stats),
            )
        )


def deliver_lines(lines_df: DataFrame, lake: Lake, delivery: str) -> None:
    """Write each line to its destination under its arrival date. Idempotent for a given ``delivery``."""
    write_lines(
        measure_lines(lines_df, lake.entity),
        lake,
        lambda zone, df, rows_per_file: zone.deliver(df, delivery, rows_per_file),
    )


def write_errors(lines_df: DataFrame, lake: Lake, delivery: str) -> DataFrame:
    """Write only the rejected lines to the error zone, and return the error rows for this delivery."""
    rejected_df = route_lines(lines_df, lake.entity).where("reason is not null")
    return lake.line_errors.read(lake.line_errors.deliver(rejected_df, delivery))


def stored_line_counts(lake: Lake) -> DataFrame:
    """Count the stored lines by destination and arrival date."""
    zone_dfs = {name: zone.read() for name, zone in destinations(lake).items()}
    zone_dfs["error"] = zone_dfs["error"].withColumns(date_parts(col("arrived_at")))
    tagged_dfs = (
        df.select(lit(name).alias("destination"), *DATE_PARTS)
        for name, df in zone_dfs.items()
    )
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("destination", *DATE_PARTS)
        .agg(count("*").alias("row_count"))
    )


def reconcile_sinks(lines_df: DataFrame) -> DataFrame:
    """Return the lines whose counts differ between the JSON and Parquet sinks, matching on exact text."""
    json_count = col("json_count")
    parquet_count = col("parquet_count")
    status = (
        when(parquet_count == 0, "json_only")
        .when(json_count == 0, "parquet_only")
        .otherwise("unequal")
    )
    return (
        lines_df.where(col("sink").isin("json", "parquet") & isnotnull("line_text"))
        .groupBy("line_text")
        .agg(
            F.min("line_id").alias("first_line_id"),
            count_if(col("sink") == "json").alias("json_count"),
            count_if(col("sink") == "parquet").alias("parquet_count"),
        )
        .where(json_count != parquet_count)
        .select(
            "first_line_id",
            "line_text",
            json_count,
            parquet_count,
            status.alias("status"),
        )
    )


def _member_text(parsed_json: Column, text: Column, name: str) -> Column:
    """Extract a field as JSON text. Non-strings use the raw line because a variant rounds integers over 38 digits."""
    string_value = as_string(get_member(parsed_json, name))
    return when(string_value.isNotNull(), quote_json_string(string_value)).when(
        parsed_json.isNotNull(), get_json_object(text, f"$['{name}']")
    )
