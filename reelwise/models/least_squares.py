"""Sharded alternating least squares (ALS) that never collects all of a movie's ratings in one task.

Users are hash-partitioned into shards. Each task solves for its shard's user vectors given the movie vectors, then
emits those users' contributions to each movie's normal equations. Spark sums the partial results and each movie is
solved once, so the model is independent of the shard count and popular movies need no special skew handling.

Shards are serialized once. If the movie vectors fit within the broadcast limit, each iteration reads the shards in
place and shuffles one partial aggregate per task and movie. Otherwise, each shard is shuffled to co-locate it with the
vectors it needs.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.cluster.joins import Lookup
from reelwise.cluster.memory import release_memory
from reelwise.cluster.scratch import Scratch, materialize
from reelwise.cluster.settings import shard_count
from reelwise.cluster.tiles import (
    Columns,
    bucket,
    bundle_rows,
    map_tiles,
    unbundle_rows,
)
from reelwise.functions.arrays import run_starts, to_matrix, to_vectors

USERS = "user_id bigint, bias double, vector array<double>"

# Task memory per rating matrix cell, measured in ordinary rows. Most of it goes to the user's normal equations.
_ROWS_PER_CELL = 16
# A serialized shard is a single large row, so limit Arrow batches by bytes rather than by row count.
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}
_MOVIES_PER_BATCH = 1 << 13


@dataclass(frozen=True)
class Objective:
    """Squared error loss with L2 regularization, weighted by ``penalty`` times each vector's observed cell count.

    Setting ``confidence`` switches to implicit feedback: values are ignored, observed cells count as 1 with that much
    extra weight, and missing cells count as 0 (Hu, Koren and Volinsky, ICDM 2008).
    """

    n_factors: int
    penalty: float
    confidence: float | None = None

    @property
    def pairs(self) -> list[tuple[int, int]]:
        """The upper-triangle indices used to store a symmetric matrix."""
        return [(i, j) for i in range(self.n_factors) for j in range(i, self.n_factors)]

    def terms(
        self, sizes: np.ndarray, fixed_factors: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Return the normal equation terms per user or movie: Gram matrix upper triangle, right-hand side and count.

        ``sizes`` gives each entity's cell count. Its cells must be contiguous in ``fixed_factors`` and ``values``.
        """
        grams = np.empty((len(sizes), self.n_factors, self.n_factors))
        rhs = np.empty((len(sizes), self.n_factors, 1))
        values = values if self.confidence is None else np.ones(len(values))
        for batch, factors, batch_values in _stack_by_size(
            sizes, fixed_factors, values
        ):
            np.matmul(factors.mT, factors, out=grams[batch])
            np.matmul(factors.mT, batch_values, out=rhs[batch])
        rows, columns = np.triu_indices(self.n_factors)
        return np.column_stack([grams[:, rows, columns], rhs[..., 0], sizes])

    def vectors(
        self,
        sizes: np.ndarray,
        fixed_factors: np.ndarray,
        values: np.ndarray,
        everyone: np.ndarray | None,
    ) -> np.ndarray:
        """Solve for each entity's factor vector, given all of its cells in the layout used by :meth:`terms`."""
        if self.confidence is not None:
            return self.solve(self.terms(sizes, fixed_factors, values), everyone)
        vectors = np.empty((len(sizes), self.n_factors, 1))
        for batch, factors, batch_values in _stack_by_size(
            sizes, fixed_factors, values
        ):
            size = factors.shape[1]
            ridge = self.penalty * size * np.eye(min(size, self.n_factors))
            # With fewer cells than factors, the dual form of ridge regression is the smaller system.
            if size < self.n_factors:
                vectors[batch] = factors.mT @ np.linalg.solve(
                    factors @ factors.mT + ridge, batch_values
                )
            else:
                vectors[batch] = np.linalg.solve(
                    factors.mT @ factors + ridge, factors.mT @ batch_values
                )
        return vectors[..., 0]

    def solve(self, terms: np.ndarray, everyone: np.ndarray | None) -> np.ndarray:
        """Solve the normal equations for each row of summed :meth:`terms`.

        ``everyone`` is the upper triangle of the Gram matrix of all fixed factors, used only for implicit feedback.
        """
        grams, rhs, counts = np.split(terms, [len(self.pairs), -1], axis=1)
        if self.confidence is not None:
            grams = everyone + self.confidence * grams
            rhs = (1 + self.confidence) * rhs
        (rows, columns), diagonal = np.array(self.pairs).T, np.arange(self.n_factors)
        matrices = np.empty((len(terms), self.n_factors, self.n_factors))
        matrices[:, rows, columns] = matrices[:, columns, rows] = grams
        matrices[:, diagonal, diagonal] += self.penalty * counts
        return np.linalg.solve(matrices, rhs[..., None])[..., 0]


def _stack_by_size(
    sizes: np.ndarray, fixed_factors: np.ndarray, values: np.ndarray
) -> Iterator[tuple]:
    """Batch consecutive entities with equal cell counts, yielding their slice and stacked factors and values."""
    offsets = np.append(0, np.cumsum(sizes))
    for start, end in pairwise([*run_starts(sizes).tolist(), len(sizes)]):
        cell_slice = slice(offsets[start], offsets[end])
        shape = (end - start, sizes[start], -1)
        yield slice(start, end), fixed_factors[cell_slice].reshape(shape), values[
            cell_slice
        ].reshape(shape)


class _Shard(NamedTuple):
    """A shard of the rating matrix, with users and movies sorted by cell count and cells sorted by user index."""

    user_ids: np.ndarray
    user_sizes: np.ndarray
    user_biases: np.ndarray
    movie_ids: np.ndarray
    movie_sizes: np.ndarray
    movie: np.ndarray
    value: np.ndarray
    # Permutation that sorts the cells by movie index.
    by_movie: np.ndarray


_SHARD_TYPES = (
    np.int64,
    np.int32,
    np.float64,
    np.int64,
    np.int32,
    np.int32,
    np.float64,
    np.int32,
)


class ShardedRatings:
    """``n_cells`` rows of ``(user_id, movie_id, value)`` for ``n_movies`` movies, sharded once for reuse across fits.

    Factors are fitted to the residuals after subtracting each user's bias. The bias is the user's mean value, shrunk
    towards 0 by ``bias_prior`` pseudo-observations. The default infinite prior disables it.
    """

    def __init__(
        self, cells: DataFrame, n_cells: int, n_movies: int, bias_prior: float = np.inf
    ):
        self._n_shards = shard_count(cells.sparkSession, _ROWS_PER_CELL * n_cells)
        self._n_movies = n_movies
        bundles = bundle_rows(
            cells.withColumn("shard", bucket("user_id", self._n_shards)), "shard"
        )
        sharded = bundles.withColumn("tile", F.col("shard"))
        schema = ", ".join(
            [
                "tile int",
                "needed array<bigint>",
                *(f"{name} binary" for name in _Shard._fields),
            ]
        )
        serialize = partial(_serialize_shard, bias_prior=bias_prior)
        shards = Scratch(cells.sparkSession).keep(
            map_tiles(serialize, schema, self._n_shards, bundles=sharded)
        )
        self._shards = shards.drop("needed")
        self._needed = shards.selectExpr("tile", "explode(needed) AS movie_id")

    def fit(self, objective: Objective, passes: int) -> tuple[DataFrame, DataFrame]:
        """Run ALS and return the materialized factors ``(user_id, bias, vector)`` and ``(movie_id, vector)``."""
        random_expr = (
            f"xxhash64(movie_id, factor) / pow(2, 63) * sqrt(3 / {objective.n_factors})"
        )
        init_expr = f"transform(sequence(1, {objective.n_factors}), factor -> {random_expr}) AS vector"
        with Scratch(self._shards.sparkSession, _SMALL_BATCHES) as scratch:
            movies = scratch.store(
                self._needed.select("movie_id")
                .distinct()
                .selectExpr("movie_id", init_expr)
            )
            for _ in range(passes):
                previous, movies = movies, self._improved(movies, objective, scratch)
                scratch.free(previous)
            users = self._over_shards(_compute_user_vectors, USERS, movies, objective)
            return scratch.keep(users), scratch.keep(movies)

    def _improved(
        self, movies: DataFrame, objective: Objective, scratch: Scratch
    ) -> DataFrame:
        partials = self._over_shards(
            _compute_movie_terms,
            "movie_id bigint, terms array<double>",
            movies,
            objective,
        )
        sum_exprs = ", ".join(
            f"sum(terms[{i}])"
            for i in range(len(objective.pairs) + objective.n_factors + 1)
        )
        totals, global_gram = (
            partials.groupBy("movie_id").agg(F.expr(f"array({sum_exprs}) AS terms")),
            None,
        )

        def solve_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                vectors = objective.solve(to_matrix(batch["terms"]), global_gram)
                yield pa.record_batch(
                    {"movie_id": batch["movie_id"], "vector": to_vectors(vectors)}
                )

        with Scratch(scratch.spark) as inner_scratch:
            if objective.confidence is not None:
                totals = inner_scratch.store(totals)
                global_gram = np.array(
                    totals.filter("movie_id IS NULL").first()["terms"][
                        : len(objective.pairs)
                    ]
                )
            return scratch.store(
                totals.filter("movie_id IS NOT NULL").mapInArrow(
                    solve_batches, movies.schema.toNullable()
                )
            )

    def _over_shards(
        self, step: Callable, schema: str, movies: DataFrame, objective: Objective
    ) -> DataFrame:
        global_gram = None
        if objective.confidence is not None:
            gram_exprs = ", ".join(
                f"sum(vector[{i}] * vector[{j}])" for i, j in objective.pairs
            )
            global_gram = np.array(movies.selectExpr(f"array({gram_exprs})").first()[0])
        size_estimate = self._n_movies, self._n_movies * 8 * (objective.n_factors + 6)
        lookup, step = Lookup(movies, size_estimate), partial(
            step, objective=objective, everyone=global_gram
        )
        if lookup.is_small:
            ids_and_vectors = _sorted_vectors(movies.toArrow())

            def process_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                yield from map(
                    pa.record_batch,
                    step(_deserialize_shards(batches), *ids_and_vectors),
                )
                release_memory()

            return self._shards.drop("tile").mapInArrow(process_partition, schema)

        def process_tile(shards: pa.Table, sent: pa.Table) -> Iterator[Columns]:
            return step(_deserialize_shards([shards]), *_sorted_vectors(sent))

        tile_vectors = lookup.join(self._needed, "movie_id", hot_keys=False)
        return map_tiles(
            process_tile, schema, self._n_shards, shards=self._shards, sent=tile_vectors
        )


def _sorted_vectors(movies: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    movies = movies.sort_by("movie_id")
    return movies["movie_id"].to_numpy(), to_matrix(movies["vector"])


def _index_ids_by_frequency(
    ids: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct ids by ascending frequency, their counts, and each input id's index in that order."""
    unique_ids, inverse, counts = np.unique(
        ids.to_numpy(), return_inverse=True, return_counts=True
    )
    order = np.argsort(counts, kind="stable")
    return unique_ids[order], counts[order], np.argsort(order)[inverse]


def _serialize_shard(bundles: pa.Table, bias_prior: float) -> Iterator[Columns]:
    cells = unbundle_rows(bundles)
    (user_ids, user_sizes, user_idx), (*movie_fields, movie_idx) = (
        _index_ids_by_frequency(cells["user_id"]),
        _index_ids_by_frequency(cells["movie_id"]),
    )
    order = np.argsort(user_idx * len(movie_idx) + movie_idx)
    by_movie = np.argsort(movie_idx[order], kind="stable")
    user_idx = user_idx[order]
    values = cells["value"].to_numpy()[order]
    biases = np.bincount(user_idx, values) / (user_sizes + bias_prior)
    shard = _Shard(
        user_ids,
        user_sizes,
        biases,
        *movie_fields,
        movie_idx[order],
        values - biases[user_idx],
        by_movie,
    )
    serialized = {
        name: [array.astype(dtype).tobytes()]
        for name, array, dtype in zip(_Shard._fields, shard, _SHARD_TYPES)
    }
    yield {
        "tile": pa.repeat(cells["shard"][0], 1),
        "needed": [shard.movie_ids.astype(np.int64)],
        **serialized,
    }


def _deserialize_shards(
    batches: Iterable[pa.RecordBatch | pa.Table],
) -> Iterator[_Shard]:
    for batch in batches:
        for row in zip(*(batch[name] for name in _Shard._fields)):
            yield _Shard(
                *(
                    np.frombuffer(field.as_buffer(), dtype)
                    for field, dtype in zip(row, _SHARD_TYPES)
                )
            )


def _solve_user_factors(
    shard: _Shard,
    vectors: np.ndarray,
    objective: Objective,
    everyone: np.ndarray | None,
) -> np.ndarray:
    """Solve for a shard's user factors, holding its movie ``vectors`` fixed."""
    return objective.vectors(
        shard.user_sizes, vectors.take(shard.movie, axis=0), shard.value, everyone
    )


def _compute_user_vectors(
    shards: Iterable[_Shard], movie_ids: np.ndarray, vectors: np.ndarray, **problem
) -> Iterator[Columns]:
    for shard in shards:
        user_factors = _solve_user_factors(
            shard, vectors[movie_ids.searchsorted(shard.movie_ids)], **problem
        )
        yield {
            "user_id": shard.user_ids,
            "bias": shard.user_biases,
            "vector": to_vectors(user_factors),
        }


def _compute_movie_terms(
    shards: Iterable[_Shard],
    movie_ids: np.ndarray,
    vectors: np.ndarray,
    objective: Objective,
    everyone: np.ndarray | None,
) -> Iterator[Columns]:
    """Yield the shards' normal equation terms per movie, plus a null-id row with the terms over all their users."""
    totals = np.zeros(
        (len(movie_ids) + 1, len(objective.pairs) + objective.n_factors + 1)
    )
    for shard in shards:
        movie_idx = movie_ids.searchsorted(shard.movie_ids)
        user_factors = _solve_user_factors(
            shard, vectors[movie_idx], objective, everyone
        )
        user_idx = np.repeat(np.arange(len(user_factors)), shard.user_sizes).take(
            shard.by_movie
        )
        totals[movie_idx] += objective.terms(
            shard.movie_sizes,
            user_factors.take(user_idx, axis=0),
            shard.value.take(shard.by_movie),
        )
        totals[-1:] += objective.terms(
            np.array([len(user_factors)]), user_factors, np.zeros(len(user_factors))
        )
    rated_idx = np.flatnonzero(totals[:-1, -1])
    for start in range(0, len(rated_idx), _MOVIES_PER_BATCH):
        batch_idx = rated_idx[start : start + _MOVIES_PER_BATCH]
        yield {"movie_id": movie_ids[batch_idx], "terms": to_vectors(totals[batch_idx])}
    yield {"movie_id": pa.nulls(1, pa.int64()), "terms": to_vectors(totals[-1:])}
