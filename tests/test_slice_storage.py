"""Check that similarity slices are ordered for compact storage."""

from reelwise.operators.scoring import Scorer


def test_similarity_slices_are_clustered_by_anchor(spark):
    slots = spark.range(0, 6, 1, 1).selectExpr(
        "id DIV 2 AS profile_id",
        "int(id % 2) AS pos",
        "id % 2 AS movie_id",
        "3D AS rating",
    )
    rated_movies = spark.range(0, 4, 1, 1).toDF("movie_id")
    sims = rated_movies.selectExpr(
        "0L AS anchor_id", "movie_id", "1L AS n_common", "movie_id / 4 AS sim"
    )
    slices = Scorer(slots, rated_movies, sims).similarity_slices(
        slots.selectExpr("profile_id", "movie_id AS anchor_id")
    )
    assert [tuple(row) for row in slices.collect()] == [
        (profile, anchor, movie, -2 if anchor else movie / 4)
        for anchor in (0, 1)
        for profile in range(3)
        for movie in (2, 3)
    ]
