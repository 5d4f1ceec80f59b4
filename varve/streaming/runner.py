"""Helpers for running a batch job on each micro-batch of a stream with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from varve.sources.locations import Location

FLUSH_INTERVAL = "60 seconds"


def start_stream(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, str], object],
    checkpoint: Location,
    continuous: bool = False,
    output_mode: str = "append",
    interval: str = FLUSH_INTERVAL,
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` with each micro-batch and its batch name.

    On restart, Spark replays the uncommitted batch with the same rows and the same name, so an idempotent handler
    gives the stream exactly-once semantics.

    Args:
        stream_df: A streaming DataFrame.
        batch_handler: Writes one micro-batch.
        checkpoint: The query's checkpoint location.
        continuous: Keep running instead of stopping once all available input is processed.
        output_mode: Use ``update`` for a stream of running aggregates.
        interval: Processing-time trigger interval for a continuous stream.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch_df, f"{query_id}-{batch_id}")

    trigger = {"processingTime": interval} if continuous else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint.path).start()


def process_available_batches(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, str], object],
    checkpoint: Location,
) -> int:
    """Process all pending input and return the number of batches. Handler exceptions are re-raised unwrapped."""
    results, errors = [], []

    def process_and_record(batch_df: DataFrame, batch_name: str) -> None:
        try:
            results.append(batch_handler(batch_df, batch_name))
        except Exception as error:
            errors.append(error)
            raise

    try:
        start_stream(stream_df, process_and_record, checkpoint).awaitTermination()
    except StreamingQueryException as query_error:
        raise next(iter(errors), query_error) from None
    return len(results)
