"""Streaming aggregations over ratings. Each micro-batch upserts only the rows that changed."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.dates import utc_day
from reelwise.operators.catalog import explode_genres
from reelwise.operators.genres import join_ratings_with_genres
from reelwise.operators.matrix import merge_cells, build_rating_matrix
from reelwise.operators.ratings import build_rating_aggregates, filter_valid_ratings
from reelwise.sources.versioned import KeyedTable, MergeTable
from reelwise.streaming.runner import LiveTable, for_each_batch, upsert_once


def _start_upsert_stream(
    aggregate_df: DataFrame, key_columns: Sequence[str], path: str, every: str | None
) -> LiveTable:
    table = KeyedTable(
        aggregate_df.sparkSession,
        f"{path}/table",
        aggregate_df.schema.toDDL(),
        key_columns,
    )
    return LiveTable(
        table.read,
        (for_each_batch(aggregate_df, partial(upsert_once, table), path, every),),
    )


def live_user_stats(
    ratings: DataFrame, path: str, every: str | None = None
) -> LiveTable:
    """Maintain ``(user_id, total_count, total_sum, total_mean, last_ts)`` for each user."""
    stats_df = (
        filter_valid_ratings(ratings)
        .groupBy("user_id")
        .agg(*build_rating_aggregates("total"), F.max("ts").alias("last_ts"))
    )
    return _start_upsert_stream(stats_df, ["user_id"], path, every)


def live_rating_matrix(
    ratings: DataFrame, path: str, every: str | None = None
) -> LiveTable:
    """Maintain the rating matrix as ``(movie_id, user_id, rating, n_rows, last_ts)`` cells.

    The matrix is nearly as large as the rating log, so it is too large to duplicate in the state store. Each
    micro-batch is merged into the stored table instead.
    """
    schema = build_rating_matrix(ratings).schema.toDDL()
    table = MergeTable(
        ratings.sparkSession,
        f"{path}/table",
        schema,
        ["movie_id", "user_id"],
        merge_cells,
    )
    query = for_each_batch(
        ratings,
        lambda batch_df, label: table.add_once(label, build_rating_matrix(batch_df)),
        path,
        every,
    )
    return LiveTable(table.read, (query,))


def live_daily_genre_activity(
    ratings: DataFrame, movies: DataFrame, path: str, every: str | None = None
) -> LiveTable:
    """Maintain ``(day, genre, n_ratings, mean_rating)`` per UTC day. Late ratings update their event-time day."""
    genre_ratings_df = join_ratings_with_genres(
        ratings.withColumn("day", utc_day("ts")), explode_genres(movies)
    ).filter("day IS NOT NULL")
    daily_stats_df = genre_ratings_df.groupBy("day", "genre").agg(
        F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating")
    )
    return _start_upsert_stream(daily_stats_df, ["day", "genre"], path, every)
