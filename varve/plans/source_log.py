"""The source's change history, reconstructed from the change feed in source order with redeliveries removed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    map_entries,
    map_filter,
    map_zip_with,
    sha2,
    sort_array,
    struct,
    to_json,
    transform_values,
    unhex,
    when,
)

from varve.execution import with_column_once
from varve.functions.json_values import member_texts
from varve.functions.keys import NO_SEQUENCE
from varve.functions.typed_items import (
    canonicalize_typed_value,
    get_scalar_text,
    get_string_attribute,
    get_type_tag,
)
from varve.operators.scd import earliest_per_key, with_intervals
from varve.operators.sequences import with_previous
from varve.operators.slices import slice_hot_keys
from varve.plans.entity import RECORD_IDS, USERS, Entity, record_ids
from varve.plans.feed import accepted_records
from varve.plans.staging import validate_rows

CHANGE_COLUMNS = (
    "sequence_number",
    "created_at",
    "event_name",
    "item_keys",
    "new_image",
    "old_image",
)

_IMAGES = ("old_image", "new_image")


def first_deliveries(records: DataFrame) -> DataFrame:
    """Deduplicate by sequence number, keeping the earliest batch's record. Unsequenced records are dropped."""
    seq_col, *delivery_cols = record_ids(records)
    return earliest_per_key(
        records.where(col(seq_col).cast("string") != NO_SEQUENCE),
        [seq_col],
        delivery_cols,
    )


def distinct_changes(feed: DataFrame) -> DataFrame:
    """Deduplicate changes across batches and add a ``digest`` of each change's exact content."""
    columns = [record_ids(feed)[0], *CHANGE_COLUMNS[1:]]
    content = to_json(array(*(col(name).cast("string") for name in columns)))
    return (
        feed.select(columns).distinct().withColumn("digest", unhex(sha2(content, 256)))
    )


def source_history(feed: DataFrame, entity: Entity = USERS) -> DataFrame:
    """Build SCD type 2 history by source event time, which preserves changes that share a batch timestamp."""
    seq_col, *delivery_cols = record_ids(feed)
    valid = (
        validate_rows(accepted_records(feed, entity), entity)
        .where("failed_column is null")
        .select(
            seq_col,
            *delivery_cols,
            "created_at",
            entity.key,
            "event_type",
            *entity.attribute_names
        )
    )
    versions = with_intervals(
        first_deliveries(valid),
        [entity.key],
        ["created_at", seq_col],
        draw_by=[seq_col],
    )
    return versions.drop(*delivery_cols, "created_at")


def image_differences(feed: DataFrame, entity: Entity = USERS) -> DataFrame:
    """Return one row per attribute that a change added, removed or modified, with its type tags and scalar values.

    Each record is reduced to its differences before deduplication, so full images are never shuffled.
    """
    pairs = map_zip_with(
        "old_image",
        "new_image",
        lambda _, old, new: struct(old.alias("old"), new.alias("new")),
    )

    def is_changed(attribute: Column, pair: Column) -> Column:
        is_same = canonicalize_typed_value(pair["old"]).eqNullSafe(
            canonicalize_typed_value(pair["new"])
        )
        return (
            (attribute != entity.key) & ~pair["old"].eqNullSafe(pair["new"]) & ~is_same
        )

    records = _with_parsed_images(feed).select(
        *RECORD_IDS, map_filter(pairs, is_changed).alias("differences")
    )
    old, new = col("sides.old"), col("sides.new")
    return (
        first_deliveries(records)
        .select("sequence_number", explode("differences").alias("attribute", "sides"))
        .select(
            "sequence_number",
            "attribute",
            when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("change_kind"),
            get_type_tag(old).alias("old_tag"),
            get_type_tag(new).alias("new_tag"),
            get_scalar_text(old).alias("old_text"),
            get_scalar_text(new).alias("new_text"),
        )
    )


def continuity_gaps(feed: DataFrame, entity: Entity = USERS) -> DataFrame:
    """Detect changes lost before capture, where a record's old image differs from its key's previous new image.

    Images are reduced to digests before any shuffle.
    """
    keyed = with_column_once(
        feed,
        entity.key,
        get_string_attribute(member_texts(col("item_keys")), entity.key),
    )
    digests = (_image_digest(image).alias(image) for image in _IMAGES)
    records = _with_parsed_images(keyed).select(*RECORD_IDS, entity.key, *digests)
    changes = first_deliveries(records).where(col(entity.key) != "")

    lag_cols = ["sequence_number", "new_image"]
    pairs = with_previous(
        changes,
        slice_hot_keys(changes, [entity.key], ["sequence_number"], lag_cols),
        lag_cols,
    )
    expected = col("previous.new_image")
    actual = col("old_image")
    empty = _image_digest(member_texts(lit("{}")))
    gap_kind = when(expected == empty, "missed_insert").when(
        actual == empty, "missed_delete"
    )
    return pairs.where(expected != actual).select(
        "sequence_number",
        entity.key,
        col("previous.sequence_number").alias("previous_sequence"),
        gap_kind.otherwise("missed_update").alias("gap_kind"),
    )


def _with_parsed_images(feed: DataFrame) -> DataFrame:
    """Parse both images into maps of typed values: empty if the image is missing, null if it is malformed."""
    for image in _IMAGES:
        feed = with_column_once(feed, image, member_texts(coalesce(image, lit("{}"))))
    return feed


def _image_digest(image: str | Column) -> Column:
    attributes = map_entries(
        transform_values(image, lambda _, value: canonicalize_typed_value(value))
    )
    return unhex(sha2(to_json(sort_array(attributes)), 256))
