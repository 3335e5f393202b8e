"""Find users with near-duplicate sets of rated movies, using MinHash LSH and exact Jaccard verification."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.cluster.joins import ChunkedJoinTable, lookup_join, shuffle_join
from reelwise.cluster.ranking import rank_per_group
from reelwise.cluster.scratch import materialize
from reelwise.functions.arrays import to_vectors

MIN_MOVIES = 10
MIN_JACCARD = 0.8

# Two sets collide in at least one band with probability 0.997 at a Jaccard index of 0.8, and 0.0001 at 0.2.
NUM_BANDS = 32
HASHES_PER_BAND = 8

_HOT_BUCKET_THRESHOLD = 100


def find_lookalike_users(
    cells: DataFrame,
    min_jaccard: float = MIN_JACCARD,
    min_movies: int = MIN_MOVIES,
    bands: int = NUM_BANDS,
    hashes_per_band: int = HASHES_PER_BAND,
) -> DataFrame:
    """Return ``(user_a, user_b, n_common, jaccard)`` for user pairs whose movie sets reach ``min_jaccard``.

    Only users with at least ``min_movies`` movies are considered. Reported values are exact, but LSH banding has
    a small chance of missing a pair at the threshold. Identical movie sets are deduplicated before hashing and
    comparison, then expanded back to users in the result.
    """
    # A user has at most one cell per movie, which bounds the size of these arrays.
    baskets = cells.groupBy("user_id").agg(
        F.expr("sort_array(collect_list(movie_id)) AS movie_ids")
    )
    baskets = baskets.filter(f"size(movie_ids) >= {min_movies:d}")
    users = materialize(
        baskets.selectExpr("*", "unhex(md5(string(movie_ids))) AS set_id")
    )
    sets = materialize(
        users.groupBy("set_id", "movie_ids").agg(F.count("*").alias("n_users"))
    )

    hash_batches = partial(
        _compute_band_keys, bands=bands, hashes_per_band=hashes_per_band
    )
    signatures = sets.select("set_id", "movie_ids").mapInArrow(
        hash_batches, "set_id binary, band_keys array<bigint>"
    )
    band_keys = materialize(signatures).selectExpr(
        "set_id", "explode(band_keys) AS band_key"
    )
    candidates = _find_candidate_pairs(band_keys, sets, min_jaccard)
    with_set_a = shuffle_join(
        candidates, sets.selectExpr("set_id AS set_a", "movie_ids AS a"), "set_a"
    )
    scored_pairs = (
        shuffle_join(
            with_set_a, sets.selectExpr("set_id AS set_b", "movie_ids AS b"), "set_b"
        )
        .selectExpr(
            "set_a",
            "set_b",
            "bigint(size(array_intersect(a, b))) AS n_common",
            "size(a) + size(b) AS n",
        )
        .selectExpr(
            "set_a", "set_b", "n_common", "n_common / (n - n_common) AS jaccard"
        )
    )
    exact_duplicates = sets.filter("n_users > 1").selectExpr(
        "set_id", "set_id", "bigint(size(movie_ids))", "1D"
    )
    similar_pairs = scored_pairs.filter(F.col("jaccard") >= min_jaccard).union(
        exact_duplicates
    )
    return _expand_to_user_pairs(similar_pairs, users.select("set_id", "user_id"))


def _find_candidate_pairs(
    band_keys: DataFrame, sets: DataFrame, min_jaccard: float
) -> DataFrame:
    """Return the distinct pairs ``set_a < set_b`` that share a band key.

    Nearly all buckets contain a single set, so those are filtered out first.
    """
    shared_buckets = materialize(
        band_keys.groupBy("band_key").count().filter("count > 1")
    )
    members = materialize(lookup_join(band_keys, shared_buckets, "band_key"))
    hot_members = members.filter(f"count > {_HOT_BUCKET_THRESHOLD}")
    if not hot_members.isEmpty():
        rebucketed = shuffle_join(
            hot_members,
            _select_prefix_filter_movies(sets, hot_members, min_jaccard),
            "set_id",
        )
        rebucketed = rebucketed.withColumn(
            "band_key", F.xxhash64("band_key", "movie_id")
        ).drop("movie_id")
        members = materialize(
            members.filter(f"count <= {_HOT_BUCKET_THRESHOLD}").unionByName(rebucketed)
        )
    buckets = ChunkedJoinTable(
        members.selectExpr("band_key", "set_id AS set_b"), "band_key"
    )
    collisions = buckets.join(members.selectExpr("band_key", "set_id AS set_a"))
    return collisions.filter("set_a < set_b").select("set_a", "set_b").distinct()


def _select_prefix_filter_movies(
    sets: DataFrame, hot_members: DataFrame, min_jaccard: float
) -> DataFrame:
    """Return ``(set_id, movie_id)`` for the rarest movies of each set in ``hot_members``.

    The prefix is long enough that two sets reaching ``min_jaccard`` must share a prefix movie. Hot buckets form
    when many sets contain the same popular movies; splitting them by prefix movie loses no qualifying pair
    (prefix filtering; Chaudhuri et al., ICDE 2006).
    """
    set_movies = shuffle_join(sets, hot_members, "set_id", "left_semi").selectExpr(
        "set_id", "size(movie_ids) AS n", "explode(movie_ids) AS movie_id"
    )
    with_frequency = lookup_join(
        set_movies, materialize(set_movies.groupBy("movie_id").count()), "movie_id"
    )
    ranked = rank_per_group(with_frequency, ["set_id"], ["count", "movie_id"])
    return ranked.filter(f"rank <= n - ceil(n * {min_jaccard}BD) + 1").select(
        "set_id", "movie_id"
    )


def _expand_to_user_pairs(set_pairs: DataFrame, users: DataFrame) -> DataFrame:
    users_by_set = ChunkedJoinTable(users, "set_id")
    with_user_a = users_by_set.join(
        set_pairs.selectExpr(
            "set_a AS set_id",
            "set_b",
            "set_a = set_b AS is_copy",
            "n_common",
            "jaccard",
        )
    )
    user_pairs = users_by_set.join(
        with_user_a.selectExpr(
            "set_b AS set_id", "user_id AS other_id", "is_copy", "n_common", "jaccard"
        )
    )
    return user_pairs.filter("NOT is_copy OR other_id < user_id").selectExpr(
        "least(user_id, other_id) AS user_a",
        "greatest(user_id, other_id) AS user_b",
        "n_common",
        "jaccard",
    )


def _compute_band_keys(
    batches: Iterator[pa.RecordBatch], bands: int, hashes_per_band: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        movie_ids, movie_idx = np.unique(
            batch["movie_ids"].flatten().to_numpy(), return_inverse=True
        )
        offsets = batch["movie_ids"].offsets.to_numpy()
        keys = np.zeros((bands, len(batch)), np.uint64)
        hashes = movie_ids.view(np.uint64)
        for band in np.repeat(np.arange(bands), hashes_per_band):
            hashes = _splitmix64(hashes)
            keys[band] = _splitmix64(
                keys[band]
                ^ np.minimum.reduceat(hashes[movie_idx], offsets[:-1] - offsets[0])
            )
        yield pa.record_batch(
            {
                "set_id": batch["set_id"],
                "band_keys": to_vectors(keys.T.astype(np.int64)),
            }
        )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 hash, using its published constants (Steele, Lea and Flood, OOPSLA 2014)."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
