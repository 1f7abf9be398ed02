"""SparkSession setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    # Capturing a Python call site for every column dominates planning time on wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run reuses the same wide projections; the default cache size of 100 forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def start_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources come from ``spark-submit`` or ``settings``."""
    options = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
