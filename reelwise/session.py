"""SparkSession configuration tuned for the reelwise jobs."""

from pyspark.sql import SparkSession


def create_session_builder(app_name: str = "reelwise") -> SparkSession.Builder:
    """Return a preconfigured builder, leaving the master and resources to the caller or ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        # Limit Arrow batches by row count only. A byte limit is checked per row and halves throughput.
        .config("spark.sql.execution.arrow.maxBytesPerBatch", str(2**31 - 1))
        # Iterations and micro-batches repeat the same stages, so cache the generated code to avoid recompiling it.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
