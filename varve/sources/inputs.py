"""The raw inputs of the lake and their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a recursive file stream reader, overriding Spark's default of skipping files over a week old."""
    return spark.readStream.options(recursiveFileLookup=True, maxFileAge="365000d")


@dataclass(frozen=True)
class Input:
    """A Parquet input with a name, a declared schema and, for streaming, an arrival time column."""

    name: str
    schema: str
    time: str | None = None

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a Parquet file or directory using the declared schema."""
        return spark.read.schema(self.schema).parquet(path)

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read ``<name>.parquet`` from ``data_dir``."""
        return self.read(spark, f"{data_dir}/{self.name}.parquet")

    def stream(
        self, spark: SparkSession, input_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the files that arrive in ``input_dir`` or any of its subdirectories."""
        reader = create_file_stream_reader(spark).schema(self.schema)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(input_dir)


CHANGE_FEED = Input(
    "change_feed",
    "sequence_number bigint, batch_id bigint, received_at timestamp_ntz, created_at timestamp_ntz, "
    "event_name string, item_keys string, new_image string, old_image string",
    time="received_at",
)
RECORD_BATCHES = Input(
    "record_batches",
    "batch_id bigint, received_at timestamp_ntz, body string",
    time="received_at",
)
# The change feed as unpacked from record batches.
RAW_CHANGE_FEED = Input(
    "wire_feed",
    "sequence_key string, batch_id bigint, record_no int, received_at timestamp_ntz, created_at timestamp_ntz, "
    "event_name string, item_keys string, new_image string, old_image string",
    time="received_at",
)
DELIVERY_LINES = Input(
    "delivery_lines",
    "line_id bigint, sink string, arrived_at timestamp_ntz, line_text string",
    time="arrived_at",
)
USER_LANDING = Input(
    "user_landing",
    "landing_seq bigint, user_id string, cdc_type string, processing_timestamp string, "
    "user_attributes string, file_path string, landed_at timestamp_ntz",
    time="landed_at",
)
OBJECT_EVENTS = Input(
    "object_events",
    "event_id bigint, event_time timestamp_ntz, event_source string, detail_type string, "
    "bucket_name string, object_key string, size_bytes bigint",
    time="event_time",
)
PUT_REQUESTS = Input(
    "put_requests", "request_id bigint, submitted_at timestamp_ntz, body string"
)
SETTING_DOCS = Input("setting_docs", "doc_id string, doc string")
USER_ACTIVITY = Input(
    "user_activity",
    "activity_id bigint, user_id string, occurred_at timestamp_ntz, activity_type string, "
    "amount_cents bigint",
    time="occurred_at",
)
ORDERS = Input(
    "orders",
    "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
    "o_orderdate timestamp_ntz, o_orderpriority string",
)
EVENTS = Input(
    "events",
    "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
)
