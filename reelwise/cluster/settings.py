"""Size limits, read from the session so that a deployment can tune them with ``--conf``."""

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.reelwise.broadcastBytes"
TASK_ROWS = "spark.reelwise.taskRows"

LIGHT_ROWS = 500_000


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast size limit in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 << 20)))


def max_rows_per_task(spark: SparkSession) -> int:
    """Return the approximate number of rows a numeric task may hold in memory."""
    return int(spark.conf.get(TASK_ROWS, "4000000"))


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster runs concurrently."""
    return spark.sparkContext.defaultParallelism


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def writer_count(spark: SparkSession) -> int:
    """Return the task count for writing many files. Uses all cores, since even small files are slow to create."""
    return max(core_count(spark), shuffle_partitions(spark))


def count_chunks(total: int, size: int) -> int:
    """Return the number of chunks of at most ``size`` needed to hold ``total``, with a minimum of one."""
    return max(1, -(-total // size))


def task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of tasks needed for ``n_rows``, rounded up to a multiple of the core count."""
    cores = core_count(spark)
    return cores * count_chunks(n_rows, cores * max_rows_per_task(spark))


def shard_count(spark: SparkSession, n_rows: int) -> int:
    """Return a shard count that fits each shard in a task, with at least one per core unless shards would be tiny."""
    max_rows = max_rows_per_task(spark)
    max_useful_shards = count_chunks(n_rows, count_chunks(max_rows, 100))
    return max(
        count_chunks(n_rows, max_rows), min(core_count(spark), max_useful_shards)
    )


def light_shard_count(spark: SparkSession, n_rows: int) -> int:
    """Like :func:`shard_count`, but cap the shard size to save memory when larger shards bring no benefit."""
    return max(shard_count(spark, n_rows), count_chunks(n_rows, LIGHT_ROWS))
