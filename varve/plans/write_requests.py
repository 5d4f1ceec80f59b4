"""Batch write requests, the source table's bulk format: ``{"<table>": [{"PutRequest": {"Item": ...}}, ...]}``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    floor,
    forall,
    from_json,
    inline,
    lit,
    map_values,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    row_number,
    struct,
    to_json,
    transform,
    transform_values,
    when,
    xxhash64,
)

from varve.execution import get_shuffle_partitions, with_column_once
from varve.functions.json_values import (
    to_canonical_json,
    elements,
    get_member,
    member_texts,
    object_to_map,
    parse_object,
)
from varve.functions.typed_items import (
    decode_item,
    encode_item,
    is_decodable,
    get_string_attribute,
)
from varve.plans.dimensions import is_live
from varve.plans.entity import USERS, Entity
from varve.sources.locations import Location

# Maximum number of entries the source table accepts in one request.
ITEMS_PER_REQUEST = 25


def unpack_requests(requests: DataFrame, entity: Entity = USERS) -> DataFrame:
    """Explode each ``body`` into one row per entry, with an ``action`` of ``put``, ``delete`` or ``invalid``.

    Valid entries have a key and decoded payload; invalid ones keep their text in ``unreadable``. A body that is
    not an object of arrays produces one invalid row with an empty ``table_name`` and ``entry_no`` -1.
    """
    passthrough_columns = [name for name in requests.columns if name != "body"]
    tables = col("_tables")
    parsed = transform_values(
        object_to_map(parse_object(col("body"))), lambda _, entries: elements(entries)
    )
    valid_tables = when(
        forall(map_values(tables), lambda entries: entries.isNotNull()), tables
    )
    entries = (
        requests.withColumn("_tables", parsed)
        .withColumn("_tables", valid_tables)
        .select(
            *passthrough_columns,
            when(tables.isNull(), struct("body")).alias("_broken"),
            explode_outer(tables).alias("table_name", "_entries"),
        )
        .select(
            *passthrough_columns,
            "_broken",
            "table_name",
            posexplode_outer("_entries").alias("entry_no", "_entry"),
        )
    )

    entry, item = col("_entry"), col("_item")
    put_item = get_member(entry, "PutRequest", "Item")
    delete_key = get_member(entry, "DeleteRequest", "Key")
    parsed_entries = (
        entries.where("entry_no is not null or _broken is not null")
        .withColumn("_is_put", object_to_map(put_item).isNotNull())
        .withColumn(
            "_item",
            to_canonical_json(when(col("_is_put"), put_item).otherwise(delete_key)),
        )
        .withColumn("_item", member_texts(item))
        .withColumn("_key", get_string_attribute(item, entity.key))
    )
    is_valid = col("_usable")
    return with_column_once(
        parsed_entries,
        "_usable",
        is_decodable(item) & (coalesce("_key", lit("")) != ""),
    ).select(
        *passthrough_columns,
        coalesce("table_name", lit("")).alias("table_name"),
        coalesce("entry_no", lit(-1)).alias("entry_no"),
        when(~is_valid, "invalid")
        .when(col("_is_put"), "put")
        .otherwise("delete")
        .alias("action"),
        when(is_valid, col("_key")).alias(entity.key),
        when(is_valid, decode_item(item, without=entity.key)).alias(entity.payload),
        when(~is_valid, coalesce(to_canonical_json(entry), "_broken.body")).alias(
            "unreadable"
        ),
    )


def live_items(dimension: DataFrame, entity: Entity = USERS) -> DataFrame:
    """Encode each non-deleted type 1 row with a non-empty key as a typed ``item``, tagging every value as S."""
    type_tags = dict.fromkeys([entity.key, *entity.attribute_names], "S")
    return dimension.where(is_live() & (col(entity.key) != "")).select(
        entity.key, encode_item(type_tags).alias("item")
    )


def pack_items(items: DataFrame, table: str, key: str) -> DataFrame:
    """Batch items into requests, so that each ``item`` appears in exactly one ``body``.

    Batching within hash buckets avoids global row numbering. Only a bucket's last request may be partially filled.
    """
    bucketed = items.select(
        key, "item", pmod(xxhash64(key), get_shuffle_partitions(items)).alias("_lane")
    )
    row_index = row_number().over(Window.partitionBy("_lane").orderBy(key)) - 1
    requests = bucketed.withColumn(
        "_request", floor(row_index / ITEMS_PER_REQUEST)
    ).groupBy("_lane", "_request")
    return requests.agg(request_body(table, collect_list("item")).alias("body")).select(
        "body"
    )


def request_body(table: str, items: Column) -> Column:
    """Build the JSON body of a request that puts an array of typed items into a table."""
    entries = transform(
        items, lambda item: struct(struct(item.alias("Item")).alias("PutRequest"))
    )
    return to_json(struct(entries.alias(table)))


def write_bodies(requests: DataFrame, target: Location) -> Location:
    """Write one ``body`` per line, overwriting any previous export, and return the output directory."""
    output_dir = target / "write-requests"
    requests.select("body").write.mode("overwrite").text(output_dir.path)
    return output_dir


def read_string_attributes(input_dir: Location, entity: Entity = USERS) -> DataFrame:
    """Read exported bodies as one row per item and S-tagged attribute; ``request_no`` identifies the body."""
    schema = "map<string, array<struct<PutRequest: struct<Item: map<string, struct<S: string>>>>>>"
    bodies = input_dir.spark.read.text(input_dir.path).withColumn(
        "request_no", monotonically_increasing_id()
    )
    items = bodies.select(
        "request_no", inline(from_json("value", schema)[entity.name]["PutRequest"])
    )
    return items.select(
        col("Item")[entity.key]["S"].alias(entity.key),
        explode(
            transform_values("Item", lambda _, typed_value: typed_value["S"])
        ).alias("attribute", "text_value"),
        "request_no",
    )
