"""Predict a genre for unlabelled movies from the rating histories of the users who rated them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.cluster.joins import lookup_join, shuffle_join
from reelwise.cluster.ranking import top_n_per_group, with_row_number
from reelwise.cluster.scratch import materialize
from reelwise.functions.numeric import round_half_up
from reelwise.operators.catalog import explode_distinct_genres

TEST_EVERY = 5

# Placeholder values that indicate a missing genre.
PLACEHOLDERS = ("", "(unlisted)")

# Pseudo-count for smoothing a user's genre distribution towards the global distribution.
_MIX_PRIOR = 100


def genre_labels(movies: DataFrame) -> DataFrame:
    """Return ``(movie_id, genre)`` rows, excluding placeholder genres."""
    return explode_distinct_genres(movies).filter(~F.col("genre").isin(*PLACEHOLDERS))


def suggest_genres(
    ratings: DataFrame, labels: DataFrame, targets: DataFrame
) -> DataFrame:
    """Add the most likely ``genre`` for each ``movie_id`` in ``targets``. All three inputs should be materialized.

    Uses naive Bayes with a movie's raters as features: a rater is evidence for a genre to the extent that it is
    overrepresented among their labelled movies. Movies without such raters fall back to the most common label.
    """
    user_genre_counts = materialize(
        lookup_join(ratings, labels, "movie_id").groupBy("user_id", "genre").count()
    )
    votes = user_genre_counts.groupBy("genre").agg(F.sum("count").alias("n_votes"))
    genre_stats = materialize(
        votes.join(labels.groupBy("genre").agg(F.count("*").alias("n_movies")), "genre")
    )
    total_votes, default_genre = genre_stats.selectExpr(
        "sum(n_votes)", "min_by(genre, struct(-n_movies, genre))"
    ).first()

    evidence = lookup_join(user_genre_counts, genre_stats, "genre").selectExpr(
        "user_id",
        "genre",
        "n_movies",
        f"log1p(count / ({_MIX_PRIOR} * n_votes / {total_votes or 1})) AS evidence",
    )
    target_ratings = lookup_join(
        ratings, targets.select("movie_id"), "movie_id", "left_semi"
    )
    scores = (
        shuffle_join(target_ratings, evidence, "user_id")
        .groupBy("movie_id", "genre")
        .agg(F.expr("log(max(n_movies)) + sum(evidence) AS score"))
    )
    predictions = top_n_per_group(
        scores, ["movie_id"], [round_half_up("score", 9).desc(), "genre"], 1
    ).select("movie_id", "genre")
    return targets.join(predictions, "movie_id", "left").withColumn(
        "genre", F.coalesce("genre", F.lit(default_genre))
    )


def predict_missing_genres(
    ratings: DataFrame, movies: DataFrame, test_every: int = TEST_EVERY
) -> DataFrame:
    """Return ``(movie_id, role, n_cells, genre)`` predictions for unlabelled movies in the materialized ``ratings``.

    These rows have ``role`` 'missing'. To estimate accuracy, every ``test_every``-th labelled movie, ordered by id, is
    held out from training and also predicted, with ``role`` 'test'.
    """
    labels = materialize(genre_labels(movies))
    rated_movies = materialize(
        ratings.groupBy("movie_id").agg(F.count("*").alias("n_cells"))
    )
    labelled = with_row_number(
        rated_movies.join(labels, "movie_id", "left_semi"), ["movie_id"], "number"
    )
    is_test = F.col("number") % test_every == 0
    holdout = labelled.filter(is_test).selectExpr(
        "movie_id", "'test' AS role", "n_cells"
    )
    unlabelled = rated_movies.join(labels, "movie_id", "left_anti").selectExpr(
        "movie_id", "'missing' AS role", "n_cells"
    )
    train_labels = labels.join(labelled.filter(~is_test), "movie_id", "left_semi")
    return suggest_genres(
        ratings, materialize(train_labels), materialize(holdout.unionByName(unlabelled))
    )
