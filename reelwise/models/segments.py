"""Audience segments: clusters of users by the mix of genres that they rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwise.cluster.joins import Lookup, lookup_join, shuffle_join
from reelwise.cluster.ranking import with_row_number
from reelwise.cluster.scratch import materialize
from reelwise.cluster.settings import light_shard_count
from reelwise.operators.catalog import (
    explode_distinct_genres,
    estimate_genre_task_count,
)

NUM_CLUSTERS = 8
MIN_CELLS = 5


def compute_genre_shares(
    cells: DataFrame, movies: DataFrame, min_cells: int = MIN_CELLS
) -> DataFrame:
    """``(user_id, n_cells, genre, share)`` of users with ``min_cells`` movies that have a genre; shares add up to 1.

    ``cells`` is scanned twice and should be stored.
    """
    # Marking one genre of each movie lets the same aggregation count the movies too.
    genres = explode_distinct_genres(movies).selectExpr(
        "*", "genre = min(genre) OVER (PARTITION BY movie_id) AS is_first"
    )
    genres = Lookup(genres)
    n_tasks = estimate_genre_task_count(cells, genres)
    if genres.is_small:
        shelved = genres.join(cells.repartition(n_tasks, "user_id"), "movie_id")
    else:
        shelved = genres.join(cells, "movie_id").repartition(n_tasks, "user_id")
    counts = shelved.groupBy("user_id", "genre").agg(
        F.expr("count(*) AS n"), F.expr("count_if(is_first) AS n_first")
    )
    user = "OVER (PARTITION BY user_id)"
    mixes = counts.selectExpr(
        "user_id",
        f"sum(n_first) {user} AS n_cells",
        "genre",
        f"n / sum(n) {user} AS share",
    )
    return mixes.filter(f"n_cells >= {min_cells:d}")


def cluster_users_by_genre(
    mixes: DataFrame, k: int = NUM_CLUSTERS
) -> tuple[DataFrame, DataFrame]:
    """Segment :func:`genre_mixes` by k-means.

    Returns the users ``(user_id, n_cells, cluster, distance)``, with the squared distance to their cluster's mean,
    and the clusters ``(cluster, n_users, genre, mean_share)``.
    """
    mixes = materialize(mixes)
    n_tasks = light_shard_count(mixes.sparkSession, mixes.count())
    members = materialize(_assign_clusters(mixes, k))
    labelled = shuffle_join(
        mixes.repartition(n_tasks, "user_id"),
        members.repartition(n_tasks, "user_id"),
        "user_id",
    )
    sizes = members.groupBy("cluster").agg(F.count("*").alias("n_users"))
    totals = (
        labelled.groupBy("cluster", "genre")
        .agg(F.sum("share").alias("total"))
        .join(sizes, "cluster")
    )
    clusters = materialize(
        totals.selectExpr(
            "cluster", "n_users", "genre", "total / n_users AS mean_share"
        )
    )

    # |x - c|^2 = sum of x * (x - 2c) over the user's own genres, plus |c|^2.
    centers = clusters.withColumn(
        "center_norm",
        F.expr("sum(mean_share * mean_share) OVER (PARTITION BY cluster)"),
    )
    distance = F.expr(
        "greatest(0D, sum(share * (share - 2 * mean_share)) + max(center_norm)) AS distance"
    )
    users = (
        lookup_join(labelled, centers, ["cluster", "genre"])
        .groupBy("user_id", "n_cells", "cluster")
        .agg(distance)
    )
    return users, clusters


def _assign_clusters(mixes: DataFrame, k: int) -> DataFrame:
    """Every genre is a dimension of its own. A user's vector is sparse, so it costs only the genres that they rate."""
    genres = with_row_number(mixes.select("genre").distinct(), ["genre"], "number")
    width = genres.count()
    if not width:
        return mixes.selectExpr("user_id", "0 AS cluster")
    entries = F.expr(
        "sort_array(collect_list(struct(int(number - 1) AS place, share))) AS entries"
    )
    users = materialize(
        lookup_join(mixes, genres, "genre").groupBy("user_id").agg(entries)
    )
    # No built-in function makes a sparse vector, but one can be parsed from its JSON form.
    sparse = f"struct(0 AS type, {width} AS size, entries.place AS indices, entries.share AS `values`)"
    parsed = F.from_json(
        F.expr(f"to_json(struct({sparse} AS vector))"),
        StructType().add("vector", VectorUDT()),
    )
    vectors = users.withColumn("features", parsed["vector"])
    model = KMeans(k=k, seed=0, tol=1e-3, predictionCol="cluster").fit(vectors)
    return model.transform(vectors).select("user_id", "cluster")
