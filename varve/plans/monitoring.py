"""Monitoring of the lake's input: volumes, latency, hot keys and schema drift in the schemaless payload.

Estimates use fixed-size sketches, so each task shuffles one small partial aggregate per group.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    length,
    lit,
    make_dt_interval,
    percentile_approx,
    posexplode_outer,
    stddev_samp,
    unix_date,
    weekday,
    when,
    xxhash64,
)

from varve.execution import checkpoint_to_shared_dir, with_column_once
from varve.functions.json_values import (
    as_string,
    json_type,
    object_to_map,
    parse_object,
)
from varve.functions.times import (
    DATE_PARTS,
    epoch_seconds,
    hour_start,
    instant,
    parse_stamp,
    week_start,
)
from varve.operators.documents import parse_json_objects
from varve.plans.entity import USERS, Entity
from varve.plans.feed import change_type

SLOW_DELIVERY_SECONDS = 60

# 2**14 registers give a standard error of 0.8 percent.
_DISTINCT_SKETCH_BITS = 14
# The quantile sketch's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def partition_profile(landing_table: DataFrame, entity: Entity = USERS) -> DataFrame:
    """Profile each date partition of a crawled landing table: row and key counts, time range and max sequence."""
    arrival_seq = (
        entity.arrival[0]
        if entity.arrival[0] in landing_table.columns
        else lit(None).cast("bigint")
    )
    return landing_table.groupBy(*DATE_PARTS).agg(
        count("*").alias("row_count"),
        count_distinct(entity.key).alias(f"{entity.name}_count"),
        F.min("processing_timestamp").alias("min_stamp"),
        F.max("processing_timestamp").alias("max_stamp"),
        F.max(arrival_seq).alias("max_seq"),
    )


def changed_keys_by_day(landing: DataFrame, entity: Entity = USERS) -> DataFrame:
    """Estimate the daily, rolling 7-day and cumulative distinct key counts for each landing date."""
    daily = (
        landing.where(isnotnull(entity.key))
        .groupBy(_landed_date())
        .agg(
            count("*").alias("row_count"), _distinct_sketch(entity.key).alias("sketch")
        )
    )
    # An unpartitioned window is safe here: there is only one row per calendar day.
    date_window = Window.orderBy(unix_date("landed_date"))
    sketches = {
        "day": col("sketch"),
        "week": hll_union_agg("sketch").over(date_window.rangeBetween(-6, 0)),
        "total": hll_union_agg("sketch").over(
            date_window.rangeBetween(Window.unboundedPreceding, 0)
        ),
    }
    estimates = (
        hll_sketch_estimate(sketch).alias(f"{span}_{entity.name}s")
        for span, sketch in sketches.items()
    )
    return daily.select("landed_date", "row_count", *estimates)


def landing_lag_by_day(landing: DataFrame) -> DataFrame:
    """Compute daily percentiles of the processing-to-landing lag in seconds, for sizing a run's lookback window."""
    lag = epoch_seconds(col("landed_at")) - epoch_seconds(col("stamp"))
    percentiles = (50, 95, 99)
    quantiles = percentile_approx(
        lag, [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        with_column_once(landing, "stamp", parse_stamp(col("processing_timestamp")))
        .where("stamp is not null")
        .groupBy(_landed_date())
        .agg(
            count("*").alias("row_count"),
            *(
                quantiles[index].alias(f"p{percentile}_lag")
                for index, percentile in enumerate(percentiles)
            ),
            F.max(lag).alias("max_lag"),
        )
    )


def hot_keys_by_week(
    landing: DataFrame, share: float = 0.01, entity: Entity = USERS
) -> DataFrame:
    """Return every key with at least ``share`` of a week's rows, and none with less than half of that.

    The sketch's error is below ``share / 20``, so a threshold of ``0.75 * share`` satisfies both
    guarantees.
    """
    top_keys = call_function(
        "approx_top_k", col(entity.key), lit(round(2 / share)), lit(round(100 / share))
    )
    return (
        landing.where(isnotnull(entity.key))
        .groupBy(_landed_week())
        .agg(count("*").alias("week_rows"), top_keys.alias("frequent"))
        .select(
            "week_start",
            inline("frequent").alias(entity.key, "estimated_rows"),
            "week_rows",
        )
        .where(col("estimated_rows") >= 0.75 * share * col("week_rows"))
    )


def attribute_cardinality(landing: DataFrame, entity: Entity = USERS) -> DataFrame:
    """Profile the string values of each payload attribute: count, max length and approximate distinct count."""
    attributes = landing.select(
        object_to_map(parse_object(col(entity.payload))).alias("members")
    )
    return (
        attributes.select(explode_outer("members").alias("attribute", "value"))
        .transform(with_column_once, "value", as_string(col("value")))
        .where("value is not null")
        .groupBy("attribute")
        .agg(
            count("*").alias("value_count"),
            F.max(length("value")).alias("max_length"),
            hll_sketch_estimate(_distinct_sketch("value")).alias("distinct_values"),
        )
    )


def payload_drift(landing: DataFrame, entity: Entity = USERS) -> DataFrame:
    """Report weekly schema drift: each top-level payload attribute and type, its frequency, and whether it is new."""
    exploded = parse_json_objects(landing, entity.payload).select(
        _landed_week(),
        posexplode_outer(object_to_map(col("document"))).alias(
            "place", "attribute", "value"
        ),
    )
    # Count each payload at its first attribute (or its null row, if empty), so one pass also gives the totals.
    counts = checkpoint_to_shared_dir(
        exploded.groupBy(
            "week_start", "attribute", json_type(col("value")).alias("json_type")
        ).agg(
            count("*").alias("row_count"),
            count_if(coalesce("place", lit(0)) == 0).alias("payloads"),
        )
    )
    # Safe to broadcast: there is only one row per calendar week.
    totals = counts.groupBy("week_start").agg(F.sum("payloads").alias("week_rows"))
    first_week = F.min("week_start").over(Window.partitionBy("attribute", "json_type"))
    return (
        counts.where("attribute is not null")
        .join(broadcast(totals), "week_start")
        .select(
            "week_start",
            "attribute",
            "json_type",
            "row_count",
            (col("row_count") / col("week_rows")).alias("share"),
            (col("week_start") == first_week).alias("is_new"),
        )
    )


def volume_anomalies(
    landing: DataFrame,
    learn_from: datetime,
    score_from: datetime,
    score_until: datetime,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Score each hour's landed row count against the same hour of earlier weekdays or weekend days.

    The baseline is computed from the hours between ``learn_from`` and ``score_from``. Hours without rows count
    as 0, so outages are detected. An hour is an anomaly if its absolute z-score exceeds ``z_threshold``.
    """
    hour = col("hour_start")
    in_range = (col("landed_at") >= instant(learn_from)) & (
        col("landed_at") < instant(score_until)
    )
    landed = landing.where(in_range).select(
        hour_start(col("landed_at")).alias("hour_start"), lit(1).alias("rows")
    )
    hour_spine = landing.sparkSession.range(
        (score_until - learn_from) // timedelta(hours=1), numPartitions=1
    ).select(
        instant(learn_from) + make_dt_interval(hours=col("id").cast("int")), lit(0)
    )
    hourly = (
        landed.union(hour_spine).groupBy(hour).agg(F.sum("rows").alias("row_count"))
    )

    window = Window.partitionBy(F.hour(hour), weekday(hour.cast("date")) >= 5)
    baseline = when(hour < instant(score_from), col("row_count"))
    expected = avg(baseline).over(window)
    stddev = greatest(stddev_samp(baseline).over(window), lit(1.0))
    return (
        hourly.withColumns(
            {"expected": expected, "z_score": (col("row_count") - expected) / stddev}
        )
        .where(hour >= instant(score_from))
        .withColumn("is_anomaly", F.abs(F.round("z_score", 6)) > z_threshold)
    )


def hourly_change_rates(feed: DataFrame) -> DataFrame:
    """Compute record counts and delivery latency per hour of source event time and change type."""
    lag = epoch_seconds(col("received_at")) - epoch_seconds(col("created_at"))
    return (
        feed.where("event_name is not null")
        .withColumns(
            {
                "hour_start": hour_start(col("created_at")),
                "cdc_type": change_type(col("event_name")),
            }
        )
        .groupBy("hour_start", "cdc_type")
        .agg(
            count("*").alias("record_count"),
            count_if(lag > SLOW_DELIVERY_SECONDS).alias("slow_count"),
            F.max(lag).alias("max_lag_seconds"),
        )
    )


def _landed_date() -> Column:
    return col("landed_at").cast("date").alias("landed_date")


def _landed_week() -> Column:
    return week_start(col("landed_at")).alias("week_start")


def _distinct_sketch(column_name: str) -> Column:
    # Hash the values first because the sketch would otherwise ignore empty strings.
    return hll_sketch_agg(xxhash64(column_name), _DISTINCT_SKETCH_BITS)
