"""Cheaper alternatives to exact queries, using fixed-size sketches or candidate pruning."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.cluster.joins import Lookup
from reelwise.cluster.ranking import with_row_number
from reelwise.cluster.scratch import materialize
from reelwise.functions.dates import utc_year
from reelwise.operators.catalog import explode_genres
from reelwise.operators.genres import join_ratings_with_genres
from reelwise.operators.pairs import compute_pair_sums
from reelwise.operators.ratings import filter_valid_ratings
from reelwise.operators.similarity import adjusted_cosine

PERCENTILES = (25, 50, 75, 90, 99)

_STRETCHES = 512


def estimate_genre_audience(
    ratings: DataFrame, movies: DataFrame, lg_config_k: int = 14
) -> DataFrame:
    """Estimate each genre's distinct raters with HyperLogLog, returning ``(genre, period, n_users)``.

    ``period`` is a UTC year or 'all', which merges the yearly sketches. The default sketch size has a standard
    error of 0.8%.
    """
    genre_ratings = join_ratings_with_genres(
        ratings.withColumn("year", utc_year("ts")), explode_genres(movies)
    )
    yearly = genre_ratings.groupBy("genre", "year").agg(
        F.hll_sketch_agg("user_id", lg_config_k).alias("sketch")
    )
    periods = yearly.selectExpr(
        "genre",
        "sketch",
        "explode(array_compact(array(string(year), 'all'))) AS period",
    )
    return periods.groupBy("genre", "period").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_users")
    )


def estimate_activity_quantiles(
    stats: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 5000
) -> DataFrame:
    """Estimate quantiles of the rating counts in ``stats``, which has one row per user and genre.
    Returns ``(genre, percent, n_users, genre_count)``, with a relative rank error of at most 1 / ``accuracy``.
    """
    quantiles = F.percentile_approx(
        "genre_count", [percentile / 100 for percentile in percentiles], accuracy
    )
    genres = stats.groupBy("genre").agg(
        F.count("*").alias("n_users"), quantiles.alias("counts")
    )
    per_percentile = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "counts")
    ).alias("percent", "genre_count")
    return genres.select("genre", "n_users", per_percentile).select(
        "genre", "percent", "n_users", "genre_count"
    )


def find_heavy_hitters(ratings: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return ``(kind, id, n_ratings)`` for every movie and user with at least ``min_share`` of all ratings.

    False positives are possible, but none below half of ``min_share``. A single scan builds one frequent-item
    sketch per kind for each of a fixed number of partition buckets. The summed counts have an error of less than
    a quarter of ``min_share``.
    """
    max_items = ceil(16 / min_share)
    buckets = (
        filter_valid_ratings(ratings)
        .withColumn("stretch", F.spark_partition_id() % _STRETCHES)
        .groupBy("stretch")
    )
    sketches = buckets.agg(
        F.expr("count(*) AS n"),
        F.expr(f"approx_top_k(movie_id, {max_items}, {max_items}) AS movies"),
        F.expr(f"approx_top_k(user_id, {max_items}, {max_items}) AS users"),
    )
    sketches = materialize(sketches)
    unpivoted = sketches.selectExpr(
        "stack(2, 'movie', movies, 'user', users) AS (kind, counts)"
    )
    counts = unpivoted.selectExpr("kind", "inline(counts) AS (id, n)")
    totals = counts.groupBy("kind", "id").agg(F.sum("n").alias("n_ratings"))
    return totals.filter(
        F.col("n_ratings") >= sketches.agg(F.sum("n")).scalar() * (0.75 * min_share)
    )


def find_highly_similar_movies(
    deviations: DataFrame,
    min_sim: float = 0.5,
    min_common: int = 10,
    min_overlap: float = 0.05,
) -> DataFrame:
    """Return ``(movie_a, movie_b, sim_estimate)`` for pairs with similarity of at least ``min_sim``.

    A pair needs at least ``min_common`` common users, who must make up at least ``min_overlap`` of each movie's
    raters. ``deviations`` should be materialized.

    Raters are not sampled, and only pairs that cannot qualify are pruned: those where a movie has too few raters
    or the rater counts differ too much. Movies are bucketed by rater count into bands spanning a factor of
    1 / ``min_overlap``. Each band is compared only with itself and the next, so long-tail movies are never paired
    with the most popular ones.
    """
    rater_counts = (
        deviations.groupBy("movie_id")
        .agg(F.count("*").alias("n"))
        .filter(f"n >= {min_common:d}")
    )
    # Widen the bands slightly so that rounding cannot put a qualifying pair two bands apart.
    rater_counts = Lookup.stored(
        rater_counts.withColumn(
            "band", F.floor(F.log(1.001 / min_overlap, F.col("n") / min_common))
        )
    )
    # An item is a movie in its own band (guest = 0) or its replica in the band below (guest = 1).
    replicated = rater_counts.table.selectExpr(
        "*", "explode(array(0, 1)) AS guest"
    ).filter("band >= guest")
    items = Lookup(with_row_number(replicated, ["movie_id", "guest"], "item"))
    entries = items.join(deviations, "movie_id")
    entries = materialize(
        entries.selectExpr(
            "concat(user_id, '/', band - guest) AS meeting", "item", "deviation"
        )
    )
    anchors = Lookup(
        items.table.filter("guest = 0").selectExpr("item", "true AS is_anchor")
    )
    sums = compute_pair_sums(entries, "meeting", "item", "deviation", anchors=anchors)
    pairs = sums.withColumn("sim", adjusted_cosine()).filter(
        f"n_common >= {min_common:d} AND sim >= {min_sim}D"
    )
    for side in "ab":
        joined = items.join(
            pairs.withColumnRenamed(f"item_{side}", "item"), "item"
        ).drop("item", "band", "guest")
        pairs = (
            joined.filter(f"n_common >= {min_overlap} * n")
            .drop("n")
            .withColumnRenamed("movie_id", f"movie_{side}")
        )
    return pairs.selectExpr("movie_a", "movie_b", "sim AS sim_estimate")
