"""Personal rating profiles and their recommendation candidates.

A profile's *slots* are its rows ``(profile_id, pos, movie_id, rating)`` with a non-null movie and a finite rating; a
movie listed twice takes two slots. Its *anchors* are the movies in its slots that appear in ``rated``, and its
*candidates* are all other rated movies. Throughout, ``rated`` is a materialized table with one ``movie_id`` row per
rated movie.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwise.cluster.joins import Lookup, lookup_join
from reelwise.cluster.ranking import with_row_number
from reelwise.cluster.settings import count_chunks, task_count
from reelwise.cluster.tiles import bucket, explode_range
from reelwise.functions.formatting import format_array, format_decimals
from reelwise.functions.numeric import is_finite

_MOVIES_PER_BLOCK = 1024


def get_profile_slots(profiles: DataFrame) -> DataFrame:
    """Return the profile rows with a non-null movie and a finite rating."""
    valid = profiles.filter("movie_id IS NOT NULL").filter(is_finite("rating"))
    return valid.select("profile_id", "pos", "movie_id", "rating")


def profile_arrays(slots: DataFrame) -> DataFrame:
    """Collect each profile into parallel ``movie_ids`` and ``ratings`` arrays in slot order, plus formatted strings.

    Each row holds an entire profile, so this is meant for export and display. Scoring never builds these arrays.
    """
    nested = slots.groupBy("profile_id").agg(
        F.expr("sort_array(collect_list(struct(pos, movie_id, rating))) AS slots")
    )
    arrays = nested.selectExpr(
        "profile_id", "slots.movie_id AS movie_ids", "slots.rating AS ratings"
    )
    return arrays.withColumns(
        {
            "movies_line": format_array(F.col("movie_ids")),
            "ratings_line": format_array(format_decimals("ratings")),
        }
    )


def filter_cells_by_profile_movies(cells: DataFrame, slots: DataFrame) -> DataFrame:
    """Return the rows of ``cells`` whose movie appears in at least one profile."""
    return lookup_join(
        cells, slots.select("movie_id").distinct(), "movie_id", "left_semi"
    )


def get_profile_anchors(slots: DataFrame, rated: DataFrame) -> DataFrame:
    """Return the distinct ``(profile_id, anchor_id)`` pairs."""
    anchor_slots = lookup_join(slots, rated.select("movie_id"), "movie_id", "left_semi")
    return anchor_slots.selectExpr("profile_id", "movie_id AS anchor_id").distinct()


def candidate_movies(slots: DataFrame, rated: DataFrame) -> DataFrame:
    """Return ``(profile_id, movie_id)`` for every candidate of every profile that has slots."""
    return _with_candidates(slots.select("profile_id").distinct(), slots, rated)


def candidate_pairs(slots: DataFrame, rated: DataFrame) -> DataFrame:
    """Return ``(profile_id, movie_id, pos, anchor_id)``, pairing each candidate with its profile's anchor slots."""
    anchor_slots = lookup_join(slots, rated.select("movie_id"), "movie_id", "left_semi")
    pairs = _with_candidates(
        anchor_slots.selectExpr("profile_id", "pos", "movie_id AS anchor_id"),
        slots,
        rated,
    )
    return pairs.select("profile_id", "movie_id", "pos", "anchor_id")


def _with_candidates(df: DataFrame, slots: DataFrame, rated: DataFrame) -> DataFrame:
    """Repeat each row of ``df`` for every candidate ``movie_id`` of its profile. The rows must be distinct.

    Movies are joined in blocks of bounded size and exploded last, after the rows are evenly repartitioned. This
    avoids shuffling the large result and spreads a long profile across tasks.
    """
    n_movies = rated.count()
    n_blocks = count_chunks(n_movies, _MOVIES_PER_BLOCK)
    block = bucket("movie_id", n_blocks).alias("block")
    blocks = rated.groupBy(block).agg(F.collect_list("movie_id").alias("movie_ids"))
    seen = slots.groupBy("profile_id", block).agg(
        F.collect_set("movie_id").alias("seen_ids")
    )

    per_block = lookup_join(
        df.withColumn("block", explode_range(n_blocks)),
        seen,
        ["profile_id", "block"],
        "left",
    )
    n_tasks = task_count(df.sparkSession, slots.count() * n_movies)
    joined = lookup_join(
        per_block.repartition(n_tasks, *df.columns, "block"), blocks, "block"
    )
    return joined.selectExpr(
        *df.columns,
        "explode(array_except(movie_ids, coalesce(seen_ids, array()))) AS movie_id",
    )


def similarity_matrix_shape(
    slots: DataFrame, rated: DataFrame, n_movies: int | None = None
) -> DataFrame:
    """Return the count and extent (max id + 1) of the candidates and anchors of each profile that has both.

    Candidates are never enumerated. With rated movies ranked by descending id, a profile's highest candidate id is
    at the first rank not taken by one of its anchors. Pass ``n_movies`` to skip counting the rated movies.
    """
    n_movies = rated.count() if n_movies is None else n_movies
    ranks = Lookup(
        with_row_number(rated.select("movie_id"), [F.desc("movie_id")], "place"),
        (n_movies, 32 * n_movies),
    )
    anchors = ranks.join(slots.select("profile_id", "movie_id").distinct(), "movie_id")
    rank_in_profile = F.row_number().over(
        Window.partitionBy("profile_id").orderBy("place")
    )
    shapes = (
        anchors.withColumn("own_place", rank_in_profile)
        .groupBy("profile_id")
        .agg(
            F.expr("count(*) AS n_anchors"),
            F.expr("max(movie_id) + 1 AS col_extent"),
            F.expr("count_if(place = own_place) + 1 AS place"),
        )
    )
    return ranks.join(shapes, "place").selectExpr(
        "profile_id",
        f"{ranks.n_rows} - n_anchors AS n_rows",
        "n_anchors",
        "movie_id + 1 AS row_extent",
        "col_extent",
    )
