"""Ranking helpers that avoid moving a whole table into a single partition."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.cluster.scratch import materialize

Order = Sequence[Column | str]

# monotonically_increasing_id() stores the row offset in these low bits and the partition id in the upper bits.
_ROW_OFFSET_BITS = 33


def rank_per_group(
    frame: DataFrame, keys: Sequence[str], order: Order, name: str = "rank"
) -> DataFrame:
    """Add a 1-based row number within each group. Intended for groups of bounded size."""
    return frame.withColumn(
        name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )


def top_n_per_group(
    frame: DataFrame, keys: Sequence[str], order: Order, limit: int, name: str = "rank"
) -> DataFrame:
    """Return the top ``limit`` rows of each group with their rank.

    For limits below 1000, Spark applies the limit to each input partition before the shuffle, so groups can be any size.
    """
    return rank_per_group(frame, keys, order, name).filter(f"`{name}` <= {limit:d}")


def with_row_number(frame: DataFrame, order: Order, name: str) -> DataFrame:
    """Add a global 1-based row number for a total order, using range partitioning and cumulative partition offsets."""
    sorted_df = frame.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = materialize(
        sorted_df.withColumn("_place", F.monotonically_increasing_id())
    )
    indexed = indexed.withColumn("_range", F.shiftright("_place", _ROW_OFFSET_BITS))
    # Collects only one row per shuffle partition, regardless of input size.
    partition_sizes = indexed.groupBy("_range").count().toArrow().sort_by("_range")
    counts = partition_sizes["count"].to_numpy()
    offsets = pa.table(
        {"_range": partition_sizes["_range"], "_before": np.cumsum(counts) - counts}
    )
    with_offsets = indexed.join(
        F.broadcast(frame.sparkSession.createDataFrame(offsets)), "_range"
    )
    row_number = F.expr(f"_before + _place - shiftleft(_range, {_ROW_OFFSET_BITS}) + 1")
    return with_offsets.select(*frame.columns, row_number.alias(name))
