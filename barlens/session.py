"""SparkSession factory with the recommended configuration for barlens jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM won't JIT-compile larger methods, which codegen for wide tables would otherwise emit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Each window frame is a generated class; if the cache is too small, every task recompiles them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Tree training creates thousands of tiny broadcasts, and each allocates a full block.
    "spark.broadcast.blockSize": "512k",
    # Recording a call site for every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Job results do not depend on the recommended settings."""
    builder = SparkSession.builder.appName("barlens")
    if master:
        builder = builder.master(master)
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()
