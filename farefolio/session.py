"""Spark session setup for the CLI. Library callers supply their own session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Iterative operators checkpoint often; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression costs more than planning small queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and parallelism are left to ``spark-submit``."""
    builder = SparkSession.builder.appName("farefolio")
    return builder.config(map={**DEFAULT_SPARK_CONF, **(conf or {})}).getOrCreate()
