"""Multiplication by the Gram matrix ``G = B'B``, where ``B`` is a distributed sparse user-by-movie matrix.

The solvers work on *panels*: tall-skinny matrices with one row per movie. If all of a solver's panels fit within the
broadcast limit, they are NumPy arrays and a multiplication scans ``B`` once without a shuffle. Otherwise each panel is
a DataFrame and a multiplication takes two joins.
"""

import weakref
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.cluster.joins import lookup_join, shuffle_join
from reelwise.cluster.scratch import Scratch, materialize
from reelwise.cluster.settings import (
    max_broadcast_bytes,
    light_shard_count,
    count_chunks,
    shard_count,
)
from reelwise.cluster.tiles import Columns, aligned_bucket, map_tiles
from reelwise.functions.arrays import to_matrix, to_vectors

Panel = TypeVar("Panel")

_FAN_IN = 32
_ENTRIES_PER_ROW = 1 << 17


class GramMatrix(ABC, Generic[Panel]):
    """Interface for the Gram matrix ``G`` and its panel operations."""

    n_movies: int

    @abstractmethod
    def panel(self, df: DataFrame) -> Panel:
        """Convert a ``(movie_id, vector)`` DataFrame, which must have a row for every movie, to a panel."""

    @abstractmethod
    def table(self, panel: Panel) -> DataFrame:
        """Convert a panel to a ``(movie_id, vector)`` DataFrame."""

    @abstractmethod
    def times(self, panel: Panel) -> Panel:
        """Return ``G @ panel``."""

    @abstractmethod
    def inner(self, panels: Sequence[Panel], other: Panel) -> np.ndarray:
        """Return ``hstack(panels).T @ other``."""

    @abstractmethod
    def combine(self, panels: Sequence[Panel], weights: np.ndarray) -> Panel:
        """Return ``hstack(panels) @ weights``."""


def build_gram_matrix(
    entries: DataFrame, n_entries: int, n_movies: int, width: int
) -> GramMatrix:
    """Build ``G`` from the ``(user_id, movie_id, value)`` entries of ``B`` for a solver with ``width`` total columns."""
    spark = entries.sparkSession
    if 8 * n_movies * (1 + width) <= max_broadcast_bytes(spark):
        return _BroadcastGram(entries, n_entries, n_movies)
    return _JoinGram(entries, n_movies)


def _tree_sum(
    df: DataFrame, term: Callable[[pa.RecordBatch], np.ndarray], n_tasks: int, size: int
) -> np.ndarray:
    """Sum ``term(batch)``, an array of ``size`` elements, over all batches of ``df`` using tree aggregation."""

    def sum_partition(
        batches: Iterator[pa.RecordBatch], term: Callable
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            (term(batch).ravel() for batch in batches if len(batch)), np.zeros(size)
        )
        yield pa.record_batch({"total": [total.tobytes()]})

    def merge_partial_sums(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
        return sum(
            (np.frombuffer(total.as_buffer()) for total in batch["total"]),
            np.zeros(size),
        )

    totals = df.coalesce(n_tasks).mapInArrow(
        partial(sum_partition, term=term), "total binary"
    )
    while n_tasks > 1 and 8 * size * n_tasks > max_broadcast_bytes(df.sparkSession):
        n_tasks = count_chunks(n_tasks, _FAN_IN)
        totals = totals.repartition(n_tasks).mapInArrow(
            partial(sum_partition, term=merge_partial_sums), "total binary"
        )
    return merge_partial_sums(totals.toArrow())


class _BroadcastGram(GramMatrix[np.ndarray]):
    """Broadcast implementation: a panel is a NumPy array with rows sorted by movie id."""

    def __init__(self, entries: DataFrame, n_entries: int, n_movies: int):
        self.n_movies = n_movies
        self._n_tasks = shard_count(entries.sparkSession, n_entries)
        n_shards = light_shard_count(entries.sparkSession, n_entries)
        shard = aligned_bucket(entries.sparkSession, "user_id", n_shards)
        sharded = entries.select("user_id", "movie_id", "value", shard.alias("tile"))
        schema = "movie_ids binary, users binary, movies binary, entries binary"
        self._blocks = materialize(map_tiles(_pack, schema, n_shards, entries=sharded))
        self._movie_ids = np.empty(0, np.int64)

    def panel(self, df: DataFrame) -> np.ndarray:
        rows = df.toArrow().sort_by("movie_id")
        self._movie_ids = rows["movie_id"].to_numpy()
        return to_matrix(rows["vector"])

    def table(self, panel: np.ndarray) -> DataFrame:
        rows = pa.table({"movie_id": self._movie_ids, "vector": to_vectors(panel)})
        return self._blocks.sparkSession.createDataFrame(rows)

    def times(self, panel: np.ndarray) -> np.ndarray:
        broadcast_panel = self._blocks.sparkSession.sparkContext.broadcast(
            (self._movie_ids, np.ascontiguousarray(panel.T))
        )
        try:
            total = _tree_sum(
                self._blocks,
                partial(_multiply, shared=broadcast_panel),
                self._n_tasks,
                panel.size,
            )
        finally:
            broadcast_panel.destroy()
        return total.reshape(-1, self.n_movies).T

    def inner(self, panels: Sequence[np.ndarray], other: np.ndarray) -> np.ndarray:
        return np.vstack([panel.T @ other for panel in panels])

    def combine(self, panels: Sequence[np.ndarray], weights: np.ndarray) -> np.ndarray:
        split_points = np.cumsum([panel.shape[1] for panel in panels[:-1]], dtype=int)
        return sum(
            panel @ panel_weights
            for panel, panel_weights in zip(panels, np.vsplit(weights, split_points))
        )


def _pack(entries: pa.Table) -> Iterator[Columns]:
    """Pack a shard of ``B`` into sparse blocks for multiplication, keeping each user's entries in a single block."""
    user_idx = np.unique(entries["user_id"].to_numpy(), return_inverse=True)[1]
    n_blocks = count_chunks(len(entries), _ENTRIES_PER_ROW)
    user_idx, block_idx = np.divmod(user_idx, n_blocks)
    movie_ids = entries["movie_id"].to_numpy()
    values = entries["value"].to_numpy()
    for in_block in (block_idx == i for i in range(n_blocks)):
        block_movie_ids, movie_idx = np.unique(movie_ids[in_block], return_inverse=True)
        arrays = (
            block_movie_ids,
            user_idx[in_block].astype(np.int32),
            movie_idx.astype(np.int32),
            values[in_block],
        )
        yield {
            name: [array.tobytes()]
            for name, array in zip(("movie_ids", "users", "movies", "entries"), arrays)
        }


def _multiply(blocks: pa.RecordBatch, shared: Broadcast) -> np.ndarray:
    """Compute the contribution of ``blocks`` to ``G @ column`` for each column of the broadcast panel."""
    movie_ids, columns = shared.value
    total = np.zeros(columns.shape)
    for block in zip(*blocks.columns):
        dtypes = np.int64, np.int32, np.int32, np.float64
        block_movie_ids, user_idx, movie_idx, values = (
            np.frombuffer(field.as_buffer(), dtype)
            for field, dtype in zip(block, dtypes)
        )
        user_idx = user_idx.astype(np.intp)
        movie_idx = movie_ids.searchsorted(block_movie_ids)[movie_idx]
        for column, column_total in zip(columns, total):
            user_sums = np.bincount(user_idx, values * column[movie_idx])
            column_total += np.bincount(
                movie_idx, values * user_sums[user_idx], len(movie_ids)
            )
    return total


class _JoinGram(GramMatrix[tuple[DataFrame, int]]):
    """Join implementation: a panel is a materialized ``(movie_id, vector)`` DataFrame and its vector length.

    A panel's storage is released when it is garbage collected.
    """

    def __init__(self, entries: DataFrame, n_movies: int):
        self.n_movies = n_movies
        self._entries = materialize(entries.select("user_id", "movie_id", "value"))
        self._scratch = Scratch(entries.sparkSession)

    def _stored(self, df: DataFrame) -> DataFrame:
        materialized = self._scratch.store(df)
        view = materialized.select("*")
        weakref.finalize(view, self._scratch.free, materialized).atexit = False
        return view

    def panel(self, df: DataFrame) -> tuple[DataFrame, int]:
        materialized = self._stored(df)
        return materialized, len(materialized.first()["vector"])

    def table(self, panel: tuple[DataFrame, int]) -> DataFrame:
        return materialize(panel[0])

    def times(self, panel: tuple[DataFrame, int]) -> tuple[DataFrame, int]:
        df, width = panel
        weighted_sum = F.array(
            *(F.expr(f"sum(value * vector[{i}])") for i in range(width))
        ).alias("vector")
        for join_key, group_key in ("movie_id", "user_id"), ("user_id", "movie_id"):
            joined = lookup_join(
                self._entries, df, join_key, hot_keys=join_key == "movie_id"
            )
            df = self._stored(joined.groupBy(group_key).agg(weighted_sum))
        return df, width

    def inner(
        self, panels: Sequence[tuple[DataFrame, int]], other: tuple[DataFrame, int]
    ) -> np.ndarray:
        stacked, width = self._side_by_side([*panels, other])
        left_width = width - other[1]

        def multiply_batch(batch: pa.RecordBatch) -> np.ndarray:
            matrix = to_matrix(batch["vector"])
            return matrix[:, :left_width].T @ matrix[:, left_width:]

        n_tasks = shard_count(stacked.sparkSession, self.n_movies * width)
        return _tree_sum(
            stacked, multiply_batch, n_tasks, left_width * other[1]
        ).reshape(left_width, -1)

    def combine(
        self, panels: Sequence[tuple[DataFrame, int]], weights: np.ndarray
    ) -> tuple[DataFrame, int]:
        def apply_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                vectors = to_vectors(to_matrix(batch["vector"]) @ weights)
                yield pa.record_batch(
                    {"movie_id": batch["movie_id"], "vector": vectors}
                )

        combined = self._side_by_side(panels)[0].mapInArrow(
            apply_weights, "movie_id bigint, vector array<double>"
        )
        return self._stored(combined), weights.shape[1]

    @staticmethod
    def _side_by_side(panels: Sequence[tuple[DataFrame, int]]) -> tuple[DataFrame, int]:
        stacked = panels[0][0]
        for df, _ in panels[1:]:
            joined = shuffle_join(stacked, df.toDF("movie_id", "more"), "movie_id")
            stacked = joined.selectExpr("movie_id", "concat(vector, more) AS vector")
        return stacked, sum(width for _, width in panels)
