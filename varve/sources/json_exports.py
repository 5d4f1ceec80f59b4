"""Parsers that convert the source systems' JSON formats to the lake's input schemas.

The line-based parsers accept text input from either ``spark.read.text`` or ``spark.readStream.text``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get_json_object,
    lit,
    nullif,
    pmod,
    posexplode,
    unix_millis,
    when,
    xxhash64,
)

from varve.functions.json_values import (
    as_string,
    to_canonical_json,
    elements,
    get_member,
    object_to_map,
    parse_object,
)
from varve.functions.keys import sequence_key
from varve.functions.times import to_utc_ntz

# Sentinel ``record_no`` for the row that represents an entire malformed batch body.
WHOLE_BODY_RECORD_NO = -1

_BATCH_IDS_PER_MILLISECOND = 2**20


def parse_change_feed(lines_df: DataFrame) -> DataFrame:
    """The change feed in files that hold one batch, ``{"Records": [...]}``, per line.

    A batch counts as received when its file was written, so reading it again gives the same rows. The batches of
    one file have ids in no particular order; it is the sequence numbers that order their records.
    """
    modified_at = col("_metadata.file_modification_time")
    batch_hash = pmod(
        xxhash64("_metadata.file_name", "value"), _BATCH_IDS_PER_MILLISECOND
    )
    batches_df = lines_df.select(
        (unix_millis(modified_at) * _BATCH_IDS_PER_MILLISECOND + batch_hash).alias(
            "batch_id"
        ),
        to_utc_ntz(modified_at).alias("received_at"),
        col("value").alias("body"),
    )
    return unpack_record_batches(batches_df)


def unpack_record_batches(batches_df: DataFrame) -> DataFrame:
    """Explode batches (``batch_id``, ``received_at``, ``body``) into one ``RAW_CHANGE_FEED`` row per record.

    Source sequence numbers overflow every numeric type, so each is encoded as a ``sequence_key``. ``record_no`` is
    the record's zero-based position in the body. A malformed body or record is preserved as a row with its full
    text in ``new_image`` and a null event name, which the landing step routes to the error folder.
    """
    records = col("records")
    record = col("record")
    change = col("change")
    created_at = (
        change["ApproximateCreationDateTime"]
        .try_cast("decimal(16,6)")
        .cast("timestamp")
    )
    raw_payload = coalesce(to_canonical_json(record), "body")
    return (
        batches_df.withColumn(
            "records", elements(get_member(parse_object(col("body")), "Records"))
        )
        .select(
            "batch_id",
            "received_at",
            when(records.isNull(), col("body")).alias("body"),
            posexplode(coalesce(records, array(lit(None).cast("variant")))).alias(
                "record_no", "record"
            ),
        )
        .withColumn("change", object_to_map(get_member(record, "dynamodb")))
        .select(
            sequence_key(as_string(change["SequenceNumber"])).alias("sequence_key"),
            "batch_id",
            when(record.isNull(), WHOLE_BODY_RECORD_NO)
            .otherwise(col("record_no"))
            .alias("record_no"),
            "received_at",
            coalesce(to_utc_ntz(created_at), "received_at").alias("created_at"),
            when(change.isNotNull(), as_string(get_member(record, "eventName"))).alias(
                "event_name"
            ),
            _to_json_text(change["Keys"]).alias("item_keys"),
            when(change.isNotNull(), _to_json_text(change["NewImage"]))
            .otherwise(raw_payload)
            .alias("new_image"),
            _to_json_text(change["OldImage"]).alias("old_image"),
        )
    )


def parse_documents(lines_df: DataFrame) -> DataFrame:
    """Parse a collection dump with one document per line, taking ``doc_id`` from a plain or ObjectId ``_id``."""
    doc_id = coalesce(
        get_json_object("value", "$._id['$oid']"), get_json_object("value", "$._id")
    )
    return lines_df.select(doc_id.alias("doc_id"), col("value").alias("doc"))


def _to_json_text(value: Column) -> Column:
    return nullif(to_canonical_json(value), lit("null"))
