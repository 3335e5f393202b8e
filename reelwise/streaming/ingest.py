"""Streaming ingestion of ratings files into a typed, deduplicated table.

The stream is stateless: each micro-batch is deduplicated against the target table. The table is partitioned by time,
and duplicates share a timestamp, so a micro-batch reads only the partitions that its own rows fall into.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.cluster import files
from reelwise.cluster.scratch import Scratch
from reelwise.functions.dates import SECONDS_PER_DAY
from reelwise.sources.tables import RATINGS_SCHEMA
from reelwise.sources.text import parse_ratings
from reelwise.sources.versioned import (
    QUARANTINE_PART,
    Version,
    VersionedFolder,
    read_parquet,
)
from reelwise.streaming.runner import LiveTable, for_each_batch

_TABLE_NAME = "ratings"
_COLUMNS = ("user_id", "movie_id", "rating", "ts")
# 30-day partitions. Period numbers wrap after 84 years so that outlier timestamps cannot create unbounded partitions.
_PERIOD_EXPR = f"coalesce(pmod(ts DIV {30 * SECONDS_PER_DAY}, 1024), -1) AS period"


def ingest_ratings(lines: DataFrame, path: str, every: str | None = None) -> LiveTable:
    """Parse a stream of lines and append each new ``(user_id, movie_id, rating, ts)`` to ``<path>/ratings``.

    Invalid lines are appended to ``<path>/quarantine`` with their file name and rejection reason. Each micro-batch
    commits the staged files for both outputs atomically, then moves them into place. A restart completes any
    interrupted moves.
    """
    spark = lines.sparkSession
    staged_batches = VersionedFolder(spark, f"{path}/batches")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if not (version := staged_batches.find(label)):
            with Scratch(spark) as scratch, staged_batches.new_version(
                label
            ) as version:
                parsed_df = parse_ratings(batch_df).withColumn(
                    "raw_line", F.expr("IF(reason IS NULL, NULL, raw_line)")
                )
                parsed_df = scratch.store(parsed_df)
                new_ratings_df = filter_new_ratings(
                    parsed_df.filter("reason IS NULL"), f"{path}/{_TABLE_NAME}"
                )
                new_ratings_df.hint("rebalance", "period").write.partitionBy(
                    "period"
                ).parquet(version.part_path(_TABLE_NAME))
                version.write(
                    QUARANTINE_PART,
                    parsed_df.filter("reason IS NOT NULL").select(
                        "file_name", "raw_line", "reason"
                    ),
                )
        _publish_staged_files(spark, version, path)

    def read_table() -> DataFrame:
        return read_parquet(spark, RATINGS_SCHEMA, [f"{path}/{_TABLE_NAME}"]).select(
            *_COLUMNS
        )

    return LiveTable(read_table, (for_each_batch(lines, process_batch, path, every),))


def filter_new_ratings(ratings: DataFrame, table_path: str) -> DataFrame:
    """Return the distinct ratings not already in ``table_path``, with their ``period`` partition column.

    ``ratings`` is read twice, so it should already be materialized.
    """
    incoming_df = ratings.selectExpr(*_COLUMNS, _PERIOD_EXPR)
    partition_paths = [
        f"{table_path}/period={period}"
        for (period,) in incoming_df.select("period").distinct().collect()
    ]
    existing_df = read_parquet(
        ratings.sparkSession, RATINGS_SCHEMA, partition_paths
    ).hint("merge")
    return incoming_df.distinct().join(
        existing_df,
        [incoming_df[name].eqNullSafe(existing_df[name]) for name in _COLUMNS],
        "left_anti",
    )


def _publish_staged_files(spark: SparkSession, version: Version, path: str) -> None:
    for part, pattern in (_TABLE_NAME, "period=*/part-*"), (QUARANTINE_PART, "part-*"):
        for staged_path in files.glob_paths(
            spark, f"{version.part_path(part)}/{pattern}"
        ):
            files.publish(
                spark, staged_path, f"{path}/{staged_path.rpartition('/part=')[2]}"
            )
