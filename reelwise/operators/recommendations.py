"""Recommendation lists for personal profiles, and reports about them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.cluster.joins import lookup_join, shuffle_join
from reelwise.cluster.ranking import top_n_per_group, with_row_number
from reelwise.cluster.scratch import materialize
from reelwise.functions.numeric import SIMILARITY_PLACES, round_half_up
from reelwise.operators.catalog import (
    attach_titles,
    explode_distinct_genres,
    movie_titles,
)
from reelwise.operators.profiles import get_profile_anchors, get_profile_slots
from reelwise.operators.scoring import LIST_LENGTH, NEIGHBORS, Scorer
from reelwise.operators.similarity import UNDEFINED_SIMILARITY, CenteredMatrix

RECOMMENDATIONS_SCHEMA = (
    "profile_id bigint, rank int, movie_id bigint, title string, prediction double"
)
PROFILE_LENGTH = 15
RECOMMENDATIONS_PER_GENRE = 5
# The movie whose similarities are looked up as a spot check.
SPOT_CHECK_MOVIE_ID = 78499


def recommend(
    ratings: DataFrame,
    movies: DataFrame,
    profiles: DataFrame,
    k: int = NEIGHBORS,
    n: int = LIST_LENGTH,
    strict: bool = False,
    exclude_users: Sequence[int] = (),
) -> DataFrame:
    """Return each profile's top ``n`` unseen movies using item-based collaborative filtering with ``k`` neighbors.

    With ``strict``, a duplicate user-movie pair raises an error. ``exclude_users`` do not contribute to similarities.
    """
    matrix = CenteredMatrix.of_ratings(ratings, strict, exclude_users=exclude_users)
    scorer = Scorer.of_matrix(get_profile_slots(profiles), matrix)
    return attach_recommendation_titles(
        scorer.top_predictions(k, n), movie_titles(movies)
    )


def attach_recommendation_titles(recs: DataFrame, titles: DataFrame) -> DataFrame:
    """Return ``(profile_id, rank, movie_id, title, prediction)``. A movie without a title keeps its rank."""
    return attach_titles(recs, titles).select(
        "profile_id", "rank", "movie_id", "title", "prediction"
    )


def similarity_lookup(
    slots: DataFrame, matrix: CenteredMatrix, movie_id: int
) -> DataFrame:
    """Return ``(profile_id, anchor_id, sim)`` for a movie in each profile where it is a candidate; -2 if undefined."""
    is_target = F.col("movie_id") == movie_id
    rated_target = matrix.movies.filter(is_target)
    anchors = get_profile_anchors(slots, matrix.movies).filter(rated_target.exists())
    profiles_with_target = slots.filter(is_target).select("profile_id").distinct()
    eligible_anchors = shuffle_join(
        anchors, profiles_with_target, "profile_id", "left_anti"
    )
    target_sims = matrix.similarities_to(rated_target).selectExpr(
        "movie_id AS anchor_id", "sim"
    )
    joined = lookup_join(
        eligible_anchors, materialize(target_sims), "anchor_id", "left"
    )
    return joined.select(
        "profile_id",
        "anchor_id",
        F.coalesce("sim", F.lit(UNDEFINED_SIMILARITY)).alias("sim"),
    )


def get_top_predictions_per_genre(
    predictions: DataFrame, movies: DataFrame, n: int = RECOMMENDATIONS_PER_GENRE
) -> DataFrame:
    """Return ``(profile_id, genre, rank, movie_id, prediction)`` for each profile's top ``n`` candidates per genre."""
    with_genres = lookup_join(predictions, explode_distinct_genres(movies), "movie_id")
    top = top_n_per_group(
        with_genres, ["profile_id", "genre"], [F.desc("prediction"), "movie_id"], n
    )
    return top.select("profile_id", "genre", "rank", "movie_id", "prediction")


def recommend_with_fallback(
    profiles: DataFrame,
    matrix: CenteredMatrix,
    k: int = NEIGHBORS,
    n: int = LIST_LENGTH,
) -> DataFrame:
    """Recommend movies for every profile, even one without slots. Positive predictions rank first (``source``
    'personal'), followed by the most rated unseen movies ('popular', with a null prediction).
    """
    scorer = Scorer.of_matrix(get_profile_slots(profiles), matrix)
    personal = scorer.top_predictions(k, n).filter("prediction > 0").drop("rank")

    # The top n + (number of seen movies) by popularity include at least n unseen movies.
    ranked = with_row_number(
        matrix.movies, [F.desc("n_raters"), "movie_id"], "place"
    ).drop("n_raters")
    cutoffs = profiles.groupBy("profile_id").agg(
        F.expr(f"count(DISTINCT movie_id) + {n:d} AS last_place")
    )
    ranks = cutoffs.selectExpr(
        "profile_id", "explode(sequence(1L, last_place)) AS place"
    )
    popular = shuffle_join(
        lookup_join(ranks, ranked, "place"),
        scorer.seen,
        ["profile_id", "movie_id"],
        "left_anti",
    )

    candidates = personal.unionByName(popular, allowMissingColumns=True)
    merged = candidates.groupBy("profile_id", "movie_id").agg(
        F.max("prediction").alias("prediction"), F.max("place").alias("place")
    )
    order = [
        F.desc_nulls_last("prediction"),
        F.expr("IF(prediction IS NULL, place, movie_id)"),
    ]
    return top_n_per_group(merged, ["profile_id"], order, n).selectExpr(
        "profile_id",
        "rank",
        "movie_id",
        "IF(prediction IS NULL, 'popular', 'personal') AS source",
        "prediction",
    )


def recommend_for_users(
    users: DataFrame,
    matrix: CenteredMatrix,
    max_slots: int = PROFILE_LENGTH,
    k: int = NEIGHBORS,
    n: int = LIST_LENGTH,
) -> DataFrame:
    """Return ``(user_id, rank, movie_id, prediction)`` for selected users in the rating log, such as genre leaders.

    A user's profile is their ``max_slots`` highest rated movies. Any movie they have a matrix cell for is excluded.
    """
    user_ids = materialize(users.select("user_id").distinct())
    user_cells = lookup_join(
        matrix.cells, user_ids, "user_id", "left_semi", hot_keys=False
    )
    seen = user_cells.selectExpr("user_id AS profile_id", "movie_id", "rating")
    slots = top_n_per_group(
        seen.filter("rating != 0"),
        ["profile_id"],
        [F.desc("rating"), "movie_id"],
        max_slots,
        "pos",
    )
    recs = Scorer.of_matrix(materialize(slots), matrix, seen).top_predictions(k, n)
    return recs.selectExpr("profile_id AS user_id", "rank", "movie_id", "prediction")


def explain_recommendations(
    slots: DataFrame,
    matrix: CenteredMatrix,
    titles: DataFrame,
    k: int = NEIGHBORS,
    n: int = LIST_LENGTH,
) -> DataFrame:
    """Return each recommendation's neighbor count and reason: the neighbor with the highest ``sim * rating``."""
    sims = materialize(matrix.similarities_to(slots).filter("sim IS NOT NULL"))
    rec_keys = ["profile_id", "rank", "movie_id"]
    scorer = Scorer(slots, matrix.movies, sims)
    recs = materialize(scorer.top_predictions(k, n).select(*rec_keys))

    pair_keys = ["anchor_id", "movie_id"]
    pairs = shuffle_join(
        scorer.possible_neighbors(k).withColumnRenamed("movie_id", "anchor_id"),
        recs,
        "profile_id",
    )
    pair_sims = lookup_join(
        sims,
        pairs.select(*pair_keys).distinct(),
        pair_keys,
        "left_semi",
        hot_keys=False,
    )
    scored_pairs = shuffle_join(pairs, pair_sims, pair_keys)
    neighbors = top_n_per_group(
        scored_pairs, rec_keys, [F.desc("sim"), "pos"], k, "place"
    )
    sort_key = F.struct(round_half_up("sim * rating", SIMILARITY_PLACES), -F.col("pos"))
    reasons = neighbors.groupBy(*rec_keys).agg(
        F.count("*").alias("n"),
        F.max_by(F.struct("anchor_id", "sim", "rating", "n_common"), sort_key).alias(
            "reason"
        ),
    )
    explained = shuffle_join(recs, reasons, rec_keys, "left").withColumn(
        "reason_id", F.col("reason.anchor_id")
    )
    return attach_titles(explained, titles, "reason_id", "reason_title").selectExpr(
        *rec_keys,
        "int(coalesce(n, 0)) AS n_neighbors",
        "reason_id",
        "reason_title",
        "reason.sim AS reason_sim",
        "reason.rating AS reason_rating",
        "reason.n_common AS reason_common",
    )


def recommendation_exposure(recs: DataFrame, rated: DataFrame) -> DataFrame:
    """Return each rated movie's ``n_raters``, the number of lists that recommend it, and its best and mean rank."""
    exposure = recs.groupBy("movie_id").agg(
        F.count("*").alias("n_lists"),
        F.min("rank").alias("best_rank"),
        F.avg("rank").alias("mean_rank"),
    )
    return rated.join(exposure, "movie_id", "left").fillna(0, "n_lists")
