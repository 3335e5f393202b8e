"""Association rules and frequent itemsets over users' liked movies."""

from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.cluster.joins import lookup_join, shuffle_join
from reelwise.cluster.scratch import materialize
from reelwise.cluster.settings import light_shard_count, count_chunks, max_rows_per_task
from reelwise.cluster.tiles import Columns, bucket, explode_range, map_tiles
from reelwise.functions.arrays import locate, to_matrix, to_vectors
from reelwise.operators.pairs import compute_pair_sums
from reelwise.operators.ratings import GUEST_USER_ID, filter_valid_ratings
from reelwise.operators.similarity import symmetrize_pairs

LIKED_FROM = 4
MIN_USERS = 5
MIN_PERCENT = 1

_WORDS_PER_CHUNK = 1 << 18


def get_liked_movies(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``(user_id, movie_id)`` pairs rated four stars or more, excluding the guest account."""
    liked = filter_valid_ratings(ratings).filter(
        f"user_id > {GUEST_USER_ID} AND rating >= {LIKED_FROM}"
    )
    return liked.select("user_id", "movie_id").distinct()


def also_liked_rules(likes: DataFrame, min_users: int = MIN_USERS) -> DataFrame:
    """Build association rules, in both directions, for movie pairs liked by at least ``min_users`` users.

    Returns ``(movie_id, also_id, n_both, confidence, lift)``.
    """
    likes = materialize(likes)
    like_counts = materialize(likes.groupBy("movie_id").count())
    n_users = likes.agg(F.count_distinct("user_id")).scalar()
    pairs = compute_pair_sums(likes, "user_id", "movie_id").toDF(
        "movie_a", "movie_b", "n_both"
    )
    rules = symmetrize_pairs(
        pairs.filter(f"n_both >= {min_users:d}"), "movie_id", "also_id"
    )
    rules = lookup_join(rules, like_counts.toDF("movie_id", "n_fans"), "movie_id")
    rules = lookup_join(rules, like_counts.toDF("also_id", "n_also_fans"), "also_id")
    confidence = F.expr("n_both / n_fans")
    lift = confidence * n_users / F.col("n_also_fans")
    return rules.select(
        "movie_id",
        "also_id",
        "n_both",
        confidence.alias("confidence"),
        lift.alias("lift"),
    )


def frequent_liked_sets(
    likes: DataFrame, min_users: int = MIN_USERS, min_percent: float = MIN_PERCENT
) -> DataFrame:
    """Return ``(movie_ids, n_movies, n_users, support)`` for every frequent itemset of two or more liked movies.

    An itemset is frequent if its support reaches both ``min_users`` and ``min_percent`` of the users with two or
    more likes. Itemsets grow by one movie per level. Each user shard counts the candidates on its own bitmaps and
    Spark sums the counts, so unlike with an FP-tree, no task has to hold all users who like a movie.
    """
    likes = materialize(likes)
    basket_sizes = likes.groupBy("user_id").agg(F.count("*").alias("n"))
    n_users, n_likes = basket_sizes.selectExpr(
        "count_if(n >= 2)", "coalesce(sum(n), 0)"
    ).first()
    is_frequent = f"n_users >= {max(min_users, ceil(n_users * min_percent / 100))}"

    frequent_movies = (
        likes.groupBy("movie_id").agg(F.count("*").alias("n_users")).filter(is_frequent)
    )
    likes = lookup_join(likes, materialize(frequent_movies), "movie_id", "left_semi")
    pairs = compute_pair_sums(likes, "user_id", "movie_id").selectExpr(
        "array(item_a, item_b) AS ids", "n_common AS n_users"
    )
    levels = [materialize(pairs.filter(is_frequent))]
    n_shards = light_shard_count(likes.sparkSession, n_likes)
    bitmaps = _build_user_bitmaps(likes, n_shards)
    # Apriori property: a frequent (k + 1)-itemset requires k + 1 frequent k-itemsets.
    while levels[-1].count() > len(levels) + 1:
        counts = _count_support_by_shard(
            materialize(_extend_itemsets(levels[-1], levels[0])),
            len(levels) + 2,
            bitmaps,
            n_shards,
        )
        levels.append(
            materialize(
                counts.groupBy("ids")
                .agg(F.sum("n").alias("n_users"))
                .filter(is_frequent)
            )
        )

    return reduce(DataFrame.unionByName, levels).selectExpr(
        "array_join(CAST(ids AS array<string>), ',') AS movie_ids",
        "size(ids) AS n_movies",
        "n_users",
        f"try_divide(n_users, {n_users}) AS support",
    )


def _count_support_by_shard(
    sets: DataFrame, size: int, bitmaps: DataFrame, n_shards: int
) -> DataFrame:
    """Return support counts ``(ids, n)`` per shard. Itemsets of ``size`` movies are split into task-sized blocks."""
    n_blocks = count_chunks(sets.count() * size, max_rows_per_task(sets.sparkSession))
    tile = F.expr(f"shard * {n_blocks} + block AS tile")
    sets = sets.select(
        "ids",
        bucket("ids", n_blocks).alias("block"),
        explode_range(n_shards).alias("shard"),
    )
    bitmaps = bitmaps.withColumnRenamed("tile", "shard").withColumn(
        "block", explode_range(n_blocks)
    )
    inputs = {
        "bitmaps": bitmaps.select("movie_id", "bits", tile),
        "sets": sets.select("ids", tile),
    }
    return map_tiles(
        _count_itemset_support,
        "ids array<bigint>, n bigint",
        n_shards * n_blocks,
        **inputs,
    )


def _extend_itemsets(sets: DataFrame, frequent_pairs: DataFrame) -> DataFrame:
    """Generate candidates by extending each sorted itemset with a movie that forms a frequent pair with its last item.

    A candidate is kept only if replacing that last item with the new movie also gives a frequent itemset.
    """
    with_last_id = sets.selectExpr("ids", "element_at(ids, -1) AS last_id")
    candidates = lookup_join(
        with_last_id,
        frequent_pairs.selectExpr("ids[0] AS last_id", "ids[1] AS next_id"),
        "last_id",
    ).selectExpr(
        "array_append(ids, next_id) AS larger",
        "array_append(slice(ids, 1, size(ids) - 1), next_id) AS ids",
    )
    return shuffle_join(candidates, sets, "ids", "left_semi").selectExpr(
        "larger AS ids"
    )


def _build_user_bitmaps(likes: DataFrame, n_shards: int) -> DataFrame:
    """Return ``(tile, movie_id, bits)``, with one bit per user in the shard, set if they like the movie."""
    shard = bucket("user_id", n_shards)
    sharded = likes.withColumns({"shard": shard, "tile": shard})
    return materialize(
        map_tiles(
            _pack_bits,
            "tile int, movie_id bigint, bits array<bigint>",
            n_shards,
            likes=sharded,
        )
    )


def _pack_bits(likes: pa.Table) -> Iterator[Columns]:
    movie_ids, movie_idx = np.unique(likes["movie_id"].to_numpy(), return_inverse=True)
    user_idx = np.unique(likes["user_id"].to_numpy(), return_inverse=True)[1]
    bits = np.zeros((len(movie_ids), user_idx.max() // 64 + 1), np.int64)
    np.bitwise_or.at(bits, (movie_idx, user_idx // 64), np.left_shift(1, user_idx % 64))
    yield {
        "tile": pa.repeat(likes["shard"][0], len(movie_ids)),
        "movie_id": movie_ids,
        "bits": to_vectors(bits),
    }


def _count_itemset_support(bitmaps: pa.Table, sets: pa.Table) -> Iterator[Columns]:
    if not (len(bitmaps) and len(sets)):
        return
    bitmaps = bitmaps.sort_by("movie_id")
    bits = to_matrix(bitmaps["bits"]).view(np.uint64)
    ids = to_matrix(sets["ids"])
    bitmap_idx = locate(bitmaps["movie_id"].to_numpy(), pa.array(ids.ravel())).reshape(
        ids.shape
    )
    matched_idx = np.flatnonzero((bitmap_idx >= 0).all(axis=1))
    for chunk in np.array_split(
        matched_idx, 1 + len(matched_idx) * bits.shape[1] // _WORDS_PER_CHUNK
    ):
        counts = np.bitwise_count(
            np.bitwise_and.reduce(bits[bitmap_idx[chunk]], axis=1)
        ).sum(axis=1, dtype=np.int64)
        yield {"ids": to_vectors(ids[chunk][counts > 0]), "n": counts[counts > 0]}
