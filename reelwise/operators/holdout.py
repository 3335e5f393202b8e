"""Leave-last-out evaluation: test recommenders on each user's held-out latest rating."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.cluster.joins import Lookup, Lookup, shuffle_join
from reelwise.cluster.ranking import top_n_per_group, with_row_number
from reelwise.cluster.scratch import materialize
from reelwise.functions.numeric import PREDICTION_PLACES, round_half_up
from reelwise.operators.matrix import drop_guest_and_unrated, build_rating_matrix
from reelwise.operators.scoring import NEIGHBORS
from reelwise.operators.similarity import CenteredMatrix

MIN_CELLS = 5
NEIGHBOR_COUNTS = (1, 5, 10, 15, 50)
CUTOFFS = (1, 5, 10, 50)


class Holdout:
    """Train/test split that holds out the latest cell of every user with at least ``min_cells`` cells.

    Guest and zero cells are excluded. ``train`` has ``(user_id, movie_id, rating)`` and ``held`` has
    ``(user_id, movie_id, actual)``. Null timestamps count as earliest; on ties, the higher movie id counts as later.
    """

    def __init__(self, ratings: DataFrame, min_cells: int = MIN_CELLS):
        latest_first = Window.partitionBy("user_id").orderBy(
            F.desc_nulls_last("last_ts"), F.desc("movie_id")
        )
        has_min_cells = F.lead("movie_id", min_cells - 1).over(latest_first).isNotNull()
        is_held_out = (F.row_number().over(latest_first) == 1) & has_min_cells
        cells = drop_guest_and_unrated(build_rating_matrix(ratings))
        split = materialize(
            cells.select("user_id", "movie_id", "rating", is_held_out.alias("is_held"))
        )
        self.train = split.filter("NOT is_held").drop("is_held")
        self.held = split.filter("is_held").selectExpr(
            "user_id", "movie_id", "rating AS actual"
        )


def predict_holdout_ratings(
    holdout: Holdout, neighbor_counts: Sequence[int] = (NEIGHBORS,)
) -> DataFrame:
    """Predict held-out ratings by item-based k-NN over the user's other movies, for each neighbor count ``k``.

    Columns: ``k, user_id, movie_id, actual, n_neighbors, has_weight, prediction``. Similarities and the
    neighbor order are computed once for all ``k``.
    """
    sims = CenteredMatrix(holdout.train).all_pairs().select("movie_a", "movie_b", "sim")
    candidates = shuffle_join(
        holdout.train.withColumnRenamed("movie_id", "anchor_id"),
        holdout.held,
        "user_id",
    )
    pairs = candidates.selectExpr(
        "*",
        "least(movie_id, anchor_id) AS movie_a",
        "greatest(movie_id, anchor_id) AS movie_b",
    )
    join_keys = ["movie_a", "movie_b"]
    sim_lookup = Lookup.stored(
        shuffle_join(sims, pairs.select(*join_keys).distinct(), join_keys, "left_semi")
    )
    scored_pairs = sim_lookup.join(pairs, join_keys, "left")
    order = [F.desc_nulls_last("sim"), "anchor_id"]
    neighbors = top_n_per_group(
        scored_pairs, ["user_id"], order, max(neighbor_counts), "place"
    )
    weighted_means = (
        neighbors.withColumn("k", F.explode(F.lit(list(neighbor_counts))))
        .filter("place <= k")
        .groupBy("k", "user_id", "movie_id", "actual")
        .agg(
            F.expr("int(count(sim)) AS n_neighbors"),
            F.expr("try_divide(sum(sim * rating), sum(abs(sim))) AS mean"),
        )
    )
    return weighted_means.withColumns(
        {
            "has_weight": F.isnotnull("mean"),
            "prediction": round_half_up("coalesce(mean, 0D)", PREDICTION_PLACES),
        }
    ).drop("mean")


def build_error_metrics(
    condition: str = "true", prediction: str = "prediction"
) -> tuple[Column, Column]:
    """Build ``mae`` and ``rmse`` aggregates of ``prediction`` against ``actual`` for rows matching ``condition``."""
    residual = f"IF({condition}, {prediction} - actual, NULL)"
    return F.expr(f"avg(abs({residual})) AS mae"), F.expr(
        f"sqrt(avg(pow({residual}, 2))) AS rmse"
    )


def neighbor_count_sweep(
    holdout: Holdout, neighbor_counts: Sequence[int] = NEIGHBOR_COUNTS
) -> DataFrame:
    """Return ``(k, n_held, n_scored, mae, rmse)`` per neighbor count; errors cover only ``has_weight`` rows."""
    metric_structs = [
        F.struct(
            F.lit(k).alias("k"),
            F.expr(f"count_if(k = {k:d}) AS n_held"),
            F.expr(f"count_if(k = {k:d} AND has_weight) AS n_scored"),
            *build_error_metrics(f"k = {k:d} AND has_weight"),
        )
        for k in neighbor_counts
    ]
    return _aggregate_to_rows(
        predict_holdout_ratings(holdout, neighbor_counts), metric_structs
    )


def compute_ranking_metrics(
    recommendations: DataFrame, held_out: DataFrame, cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """Score ``recommendations`` against held-out movies, returning ``(cutoff, n_users, hits, hit_rate, mrr, ndcg)``."""
    held_out_ranks = shuffle_join(
        held_out,
        recommendations.select("user_id", "movie_id", "rank"),
        ["user_id", "movie_id"],
        "left",
    )
    metric_structs = [
        F.expr(f"""struct(
            {cutoff:d} AS cutoff,
            count(*) AS n_users,
            count_if(rank <= {cutoff}) AS hits,
            avg(IF(rank <= {cutoff}, 1D, 0D)) AS hit_rate,
            avg(IF(rank <= {cutoff}, 1 / rank, 0D)) AS mrr,
            avg(IF(rank <= {cutoff}, 1 / log2(rank + 1), 0D)) AS ndcg)""")
        for cutoff in cutoffs
    ]
    return _aggregate_to_rows(held_out_ranks, metric_structs)


def compute_popularity_ranks(holdout: Holdout) -> DataFrame:
    """Rank each held-out movie among the user's unseen movies by rating count, as a popularity baseline.

    Returns ``(user_id, movie_id, rank)``. No recommendation lists are needed: the rank is the movie's global
    popularity rank minus the number of the user's training movies ranked above it.
    """
    counts = holdout.train.groupBy("movie_id").count()
    global_ranks = Lookup(
        with_row_number(counts, [F.desc("count"), "movie_id"], "place").drop("count")
    )
    train_ranks = global_ranks.join(holdout.train, "movie_id").selectExpr(
        "user_id", "place AS own_place"
    )
    joined = shuffle_join(
        global_ranks.join(holdout.held, "movie_id"), train_ranks, "user_id"
    )
    return joined.groupBy("user_id", "movie_id").agg(
        F.expr("max(place) - count_if(own_place < place) AS rank")
    )


def _aggregate_to_rows(df: DataFrame, metric_structs: Sequence[Column]) -> DataFrame:
    """Return one row per struct of aggregates. Unlike ``groupBy``, this emits every row even for empty input."""
    return df.agg(F.array(*metric_structs).alias("rows")).select(F.inline("rows"))
