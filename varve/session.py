"""SparkSession setup for the CLI and tests. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Incremental runs and micro-batches reuse more generated code than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("varve").config(
        map={**DEFAULT_SPARK_CONF, **(conf_overrides or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()
