"""Adjusted cosine similarity between movies (Sarwar et al., "Item-Based Collaborative Filtering", WWW 2001).

With ``x`` and ``y`` a user's mean-centered ratings of two movies,

    sim = sum(x * y) / sqrt(sum(x * x) * sum(y * y))

where all three sums run over the users who rated both. The result is null when the denominator is 0. There is no
minimum support: a single common user gives 1, -1 or null.
"""

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.cluster.joins import ChunkedJoinTable, Lookup, shuffle_join
from reelwise.cluster.scratch import materialize, materialize_with_metrics
from reelwise.cluster.settings import core_count, shuffle_partitions
from reelwise.functions.numeric import SIMILARITY_PLACES, round_half_up
from reelwise.operators.matrix import (
    summarize_rated_movies,
    build_rating_matrix,
    with_deviations,
)
from reelwise.operators.pairs import compute_pair_sums

SIMILARITY_MATRIX_SCHEMA = "movie_a bigint, movie_b bigint, n_common bigint, sim double"

# Sentinel for an undefined similarity in export formats that do not support nulls.
UNDEFINED_SIMILARITY = -2.0

# Up to this many anchors (e.g. a single profile), a join is cheaper than tiled matrix multiplication.
MAX_JOIN_ANCHORS = 24

# Co-ratings are skewed toward a few very active users, so use several tasks per core to balance the load.
_JOINS_PER_CORE = 4


def adjusted_cosine() -> Column:
    """Build the adjusted cosine expression from the columns ``xy``, ``xx`` and ``yy``."""
    cosine = round_half_up(
        "xy / sqrt(IF(xx * yy > 0, xx * yy, NULL))", SIMILARITY_PLACES
    )
    # Extremely large ratings overflow to NaN, which would otherwise sort above every number.
    return F.nanvl(cosine, F.lit(None))


class Anchors(Lookup):
    """A ``(movie_id, is_anchor)`` lookup of the distinct movies in ``slots``. ``n_slots`` is the input row count."""

    def __init__(self, slots: DataFrame):
        metric_exprs = F.expr("count(*) AS n_movies"), F.expr(
            "coalesce(sum(count), 0) AS n_slots"
        )
        movies, (n_movies, self.n_slots) = materialize_with_metrics(
            slots.groupBy("movie_id").count(), *metric_exprs
        )
        super().__init__(
            movies.selectExpr("movie_id", "true AS is_anchor"),
            (n_movies, 32 * n_movies),
        )


class _Counts(NamedTuple):
    movies: DataFrame
    n_movies: int
    n_cells: int
    n_products: int
    last_movie: int | None
    last_user: int | None


class CenteredMatrix:
    """Rating matrix cells with their deviations from the user mean, materialized once for downstream reuse.

    The guest account and ``exclude_users`` do not contribute to similarity.
    """

    def __init__(self, cells: DataFrame, exclude_users: Sequence[int] = ()):
        cells_with_counts = cells.withColumn(
            "user_cells", F.expr("count(*) OVER (PARTITION BY user_id)")
        )
        centered = with_deviations(cells_with_counts, exclude_users)
        self._stored = materialize(
            centered.select("movie_id", "user_id", "rating", "deviation", "user_cells")
        )
        self.cells = self._stored.drop("user_cells")
        self.deviations = self.cells.filter("deviation IS NOT NULL")

    @classmethod
    def of_ratings(
        cls, ratings: DataFrame, strict: bool = False, **options
    ) -> "CenteredMatrix":
        """Build the matrix from a rating log. With ``strict``, a duplicate user-movie pair is an error."""
        return cls(build_rating_matrix(ratings, strict), **options)

    @cached_property
    def _counted(self) -> _Counts:
        movies = summarize_rated_movies(self._stored, "sum(user_cells) AS n_products")
        totals = "count(*)", "coalesce(sum(n_cells), 0)", "coalesce(sum(n_products), 0)"
        movies, metrics = materialize_with_metrics(
            movies, *map(F.expr, (*totals, "max(movie_id)", "max(last_user)"))
        )
        return _Counts(movies.select("movie_id", "n_raters"), *metrics)

    @property
    def movies(self) -> DataFrame:
        """``(movie_id, n_raters)`` for every movie in the matrix."""
        return self._counted.movies

    @property
    def size(self) -> tuple[int, int]:
        """The movie count and the cell count."""
        return self._counted.n_movies, self._counted.n_cells

    @property
    def shape(self) -> dict[str, int | None]:
        """The values of :func:`~reelwise.operators.matrix.compute_matrix_shape`, without another scan."""
        extents = [
            None if max_id is None else max_id + 1
            for max_id in (self._counted.last_movie, self._counted.last_user)
        ]
        return dict(
            zip(
                ("n_rows", "n_cells", "row_extent", "col_extent"),
                (*self.size, *extents),
            )
        )

    def all_pairs(self) -> DataFrame:
        """Return ``(movie_a, movie_b, n_common, sim)`` for all ``movie_a < movie_b`` with a common user."""
        return self._pairs(None)

    def similarities_to(self, anchors: DataFrame | Anchors) -> DataFrame:
        """Return ``(anchor_id, movie_id, n_common, sim)`` from each ``movie_id`` in ``anchors`` to all other movies
        with a common user. Anchors are deduplicated, so each pair is computed once."""
        anchor_lookup = anchors if isinstance(anchors, Anchors) else Anchors(anchors)
        if anchor_lookup.n_rows <= MAX_JOIN_ANCHORS:
            return compute_similarity_by_join(self.deviations, anchor_lookup)
        return get_anchor_similarities(self._pairs(anchor_lookup), anchor_lookup)

    def _pairs(self, anchors: Lookup | None) -> DataFrame:
        options = {
            "anchors": anchors,
            "size": self.size,
            "n_products": self._counted.n_products,
        }
        pair_sums = compute_pair_sums(
            self.deviations, "user_id", "movie_id", "deviation", **options
        )
        movie_pairs = pair_sums.withColumnsRenamed(
            {"item_a": "movie_a", "item_b": "movie_b"}
        )
        return movie_pairs.select(
            "movie_a", "movie_b", "n_common", adjusted_cosine().alias("sim")
        )


def get_anchor_similarities(pairs: DataFrame, anchors: Lookup) -> DataFrame:
    """Symmetrize a similarity matrix and filter it to ``anchors``, returning ``(anchor_id, movie_id, ...)`` rows."""
    directed = anchors.join(
        symmetrize_pairs(pairs, "movie_id", "other_id"),
        "movie_id",
        "left_semi",
        hot_keys=False,
    )
    return directed.toDF("anchor_id", "movie_id", *directed.columns[2:])


def symmetrize_pairs(pairs: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Explode each ``(movie_a, movie_b, ...)`` row into two ``(source_col, target_col, ...)`` rows, in one scan."""
    other_cols = [
        column for column in pairs.columns if column not in ("movie_a", "movie_b")
    ]
    exploded = pairs.selectExpr("*", "explode(array(false, true)) AS _turned")
    return exploded.selectExpr(
        f"IF(_turned, movie_b, movie_a) AS {source_col}",
        f"IF(_turned, movie_a, movie_b) AS {target_col}",
        *other_cols,
    )


def get_co_ratings(deviations: DataFrame, slots: DataFrame) -> DataFrame:
    """Return the co-ratings ``(movie_id, anchor_id, user_id, deviation, anchor_deviation)`` for all profiles.

    There is one row per common user of an anchor and a candidate, regardless of how many profiles share that pair.
    Users with very many movies are split across several tasks to reduce skew.
    """
    profile_movies = materialize(slots.select("profile_id", "movie_id").distinct())
    anchors = Lookup.stored(
        profile_movies.groupBy("movie_id").agg(F.count("*").alias("n_profiles"))
    )
    anchor_cells = anchors.join(deviations, "movie_id", "left_semi")
    anchor_cells = anchor_cells.selectExpr(
        "user_id", "movie_id AS anchor_id", "deviation AS anchor_deviation"
    )
    cells_by_user = ChunkedJoinTable(
        deviations.select("user_id", "movie_id", "deviation"), "user_id"
    )

    # A movie that appears in every profile containing an anchor is never a candidate for that anchor.
    pair_counts = compute_pair_sums(profile_movies, "profile_id", "movie_id").toDF(
        "movie_a", "movie_b", "n_common"
    )
    always_cooccurring = anchors.join(
        symmetrize_pairs(pair_counts, "movie_id", "other_id"), "movie_id"
    ).filter("n_common = n_profiles")
    excluded_pairs = Lookup.stored(
        always_cooccurring.selectExpr("movie_id AS anchor_id", "other_id AS movie_id")
    )

    # Anti-join only anchors with exclusions: looking up a pair costs more than generating it, and popular anchors,
    # which produce most rows, rarely exclude a movie.
    anchors_to_check = Lookup.stored(
        excluded_pairs.table.select("anchor_id").distinct()
    )
    n_tasks = max(
        shuffle_partitions(slots.sparkSession),
        _JOINS_PER_CORE * core_count(slots.sparkSession),
    )
    passthrough_rows, rows_to_check = (
        cells_by_user.join(
            anchors_to_check.join(anchor_cells, "anchor_id", how), n_tasks
        ).filter("movie_id != anchor_id")
        for how in ("left_anti", "left_semi")
    )
    co_ratings = passthrough_rows.unionByName(
        excluded_pairs.join(rows_to_check, ["movie_id", "anchor_id"], "left_anti")
    )
    return co_ratings.select(
        "movie_id", "anchor_id", "user_id", "deviation", "anchor_deviation"
    )


def compute_pair_similarity(
    co_ratings: DataFrame, pair_cols: Sequence[str]
) -> DataFrame:
    """Aggregate rows with ``deviation`` and ``anchor_deviation`` columns into ``(*pair_cols, n_common, sim)``."""
    pair_sums = co_ratings.groupBy(*pair_cols).agg(
        F.expr("count(*) AS n_common"),
        F.expr("sum(deviation * anchor_deviation) AS xy"),
        F.expr("sum(deviation * deviation) AS xx"),
        F.expr("sum(anchor_deviation * anchor_deviation) AS yy"),
    )
    return pair_sums.select(*pair_cols, "n_common", adjusted_cosine().alias("sim"))


def compute_similarity_by_join(deviations: DataFrame, anchors: Lookup) -> DataFrame:
    """Compute ``(anchor_id, movie_id, n_common, sim)`` with a self-join on ``user_id``.

    Intended for a small set of ``anchors``: each deviation matches at most one row per anchor.
    """
    anchor_cells = anchors.join(deviations, "movie_id", "left_semi")
    anchor_cells = anchor_cells.selectExpr(
        "user_id", "movie_id AS anchor_id", "deviation AS anchor_deviation"
    )
    co_ratings = shuffle_join(anchor_cells, deviations, "user_id").filter(
        "movie_id != anchor_id"
    )
    return compute_pair_similarity(co_ratings, ["anchor_id", "movie_id"])
