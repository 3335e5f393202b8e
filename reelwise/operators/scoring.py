"""Score every candidate of every profile from movie similarities.

A candidate's *neighbors* are the profile's ``k`` slots with the highest defined similarity to it, including negative
similarities; ties go to the earlier slot. Its prediction is ``sum(sim * rating) / sum(abs(sim))`` over them, or 0
if the total weight is zero. Predictions are not clamped.

Joining slots to similarities would shuffle and sort a row per profile, slot and movie. Instead, profiles are
partitioned into shards and movies into blocks, and each task looks up one block's similarities for a whole shard.
The task streams them into a matrix and never buffers them as rows.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.cluster.joins import shuffle_join
from reelwise.cluster.ranking import rank_per_group, top_n_per_group
from reelwise.cluster.settings import core_count, count_chunks, max_rows_per_task
from reelwise.cluster.threads import run_in_parallel
from reelwise.cluster.tiles import (
    Columns,
    TileGrid,
    Rows,
    map_tiles,
    unbundle_in_chunks,
)
from reelwise.functions.arrays import locate, round_half_up, run_starts, to_vectors
from reelwise.functions.numeric import PREDICTION_PLACES, SIMILARITY_PLACES
from reelwise.operators.profiles import get_profile_anchors
from reelwise.operators.similarity import UNDEFINED_SIMILARITY, Anchors, CenteredMatrix

NEIGHBORS = 10
LIST_LENGTH = 50

# Approximate number of times a task uses each similarity it receives.
_REUSE = 16
_SLOTS_PER_STRETCH = 64
_ENTRIES_PER_CHUNK = 1 << 16


class _ProfileBlock(NamedTuple):
    """Scoring inputs for one profile and one block of movies. Both slots and candidates are sorted."""

    movie_ids: np.ndarray
    anchor_ids: np.ndarray
    positions: np.ndarray
    ratings: np.ndarray
    # One row per candidate and one column per slot.
    sims: np.ndarray
    n_common: np.ndarray | None = None


_ScoringStep = Callable[[_ProfileBlock], Columns]


class Scorer:
    """Scores the candidates for ``slots`` among the ``rated`` movies, using the similarities in ``sims``.

    ``sims`` has rows ``(anchor_id, movie_id, n_common, sim)`` for at least the movies in ``slots``. ``seen`` lists the
    ``(profile_id, movie_id)`` pairs to exclude from the candidates and defaults to those in ``slots``. ``sizes``
    optionally provides precomputed counts of slots, distinct slot movies and rated movies.
    """

    def __init__(
        self,
        slots: DataFrame,
        rated: DataFrame,
        sims: DataFrame,
        seen: DataFrame | None = None,
        sizes: Sequence[int] | None = None,
    ):
        self.slots = slots
        self.rated = rated
        self.sims = sims
        self.seen = (
            (slots if seen is None else seen)
            .select("profile_id", "movie_id")
            .distinct()
        )
        self._sizes = sizes

    @classmethod
    def of_matrix(
        cls, slots: DataFrame, matrix: CenteredMatrix, seen: DataFrame | None = None
    ) -> "Scorer":
        """Create a scorer that computes only the similarities needed for ``slots``."""
        anchors, (n_movies, _) = run_in_parallel(
            slots.sparkSession, partial(Anchors, slots), lambda: matrix.size
        )
        sizes = anchors.n_slots, anchors.n_rows, n_movies
        return cls(slots, matrix.movies, matrix.similarities_to(anchors), seen, sizes)

    def predictions(self, k: int = NEIGHBORS) -> DataFrame:
        """Return ``(profile_id, movie_id, prediction)`` for all candidates."""
        return self._predictions(k, keep=None)

    def ranked_predictions(self, k: int = NEIGHBORS) -> DataFrame:
        """Return all predictions with their ``rank`` in the profile, highest first; ties go to the lower movie id."""
        return rank_per_group(
            self.predictions(k), ["profile_id"], [F.desc("prediction"), "movie_id"]
        )

    def top_predictions(self, k: int = NEIGHBORS, n: int = LIST_LENGTH) -> DataFrame:
        """Return ranks 1 to ``n`` of :meth:`ranked_predictions`. Tasks emit only a profile's top ``n`` per block."""
        return top_n_per_group(
            self._predictions(k, keep=n),
            ["profile_id"],
            [F.desc("prediction"), "movie_id"],
            n,
        )

    def nearest_neighbors(self, k: int = NEIGHBORS) -> DataFrame:
        """Return each candidate's neighbors with their ``rank``, ``pos``, ``anchor_id``, ``sim`` and ``rating``."""
        fields = "movie_id bigint, rank int, pos int, anchor_id bigint, sim double, rating double"
        return self._map_panels(
            partial(_list_neighbors, k=k), fields, self.possible_neighbors(k)
        )

    def similarities(self) -> DataFrame:
        """Return ``(profile_id, movie_id, pos, anchor_id, n_common, sim)`` for each co-rated candidate-slot pair."""
        fields = (
            "movie_id bigint, pos int, anchor_id bigint, n_common bigint, sim double"
        )
        # Slots are independent here, so split long profiles into segments that can run in different tasks.
        slots = self.slots.withColumn(
            "stretch", F.expr(f"int(pos DIV {_SLOTS_PER_STRETCH})")
        )
        seen = shuffle_join(
            self.seen, slots.select("profile_id", "stretch").distinct(), "profile_id"
        )
        return self._map_stretches(
            _list_co_rated_pairs, fields, slots, seen, ["sim", "n_common"]
        )

    def similarity_vectors(self) -> DataFrame:
        """Return each candidate's ``sims`` to the profile's ``anchor_ids`` (sorted ascending), -2 where undefined."""
        fields = "movie_id bigint, anchor_ids array<bigint>, sims array<double>"
        return self._map_panels(
            _list_vectors,
            fields,
            _anchors_to_slots(get_profile_anchors(self.slots, self.rated)),
        )

    def similarity_slices(self, anchors: DataFrame) -> DataFrame:
        """Return every candidate's ``sim`` for each ``(profile_id, anchor_id)`` in ``anchors``, -2 where undefined.

        Each task emits an anchor's slices consecutively. They are nearly identical, so they compress well when stored.
        """
        slots, seen = (
            df.withColumn("stretch", F.lit(0))
            for df in (_anchors_to_slots(anchors), self.seen)
        )
        return self._map_tiles(
            _slice_tile,
            "anchor_id bigint, movie_id bigint, sim double",
            slots,
            seen,
            ["sim"],
        )

    def possible_neighbors(self, k: int) -> DataFrame:
        """Return the slots that can be among the ``k`` nearest neighbors. Slots for the same movie always tie, so
        only its first ``k`` are kept, which bounds any profile's size by ``k`` times the number of movies.
        """
        return top_n_per_group(self.slots, ["profile_id", "movie_id"], ["pos"], k).drop(
            "rank"
        )

    def _predictions(self, k: int, keep: int | None) -> DataFrame:
        step = partial(_predict, k=k, keep=keep)
        return self._map_panels(
            step, "movie_id bigint, prediction double", self.possible_neighbors(k)
        )

    def _map_panels(
        self, step: _ScoringStep, fields: str, slots: DataFrame
    ) -> DataFrame:
        slots, seen = (df.withColumn("stretch", F.lit(0)) for df in (slots, self.seen))
        return self._map_stretches(step, fields, slots, seen, ["sim"])

    def _map_stretches(
        self,
        step: _ScoringStep,
        fields: str,
        slots: DataFrame,
        seen: DataFrame,
        measures: Sequence[str],
    ) -> DataFrame:
        return self._map_tiles(
            partial(_score_tile, step=step, measures=measures),
            fields,
            slots,
            seen,
            measures,
        )

    def _map_tiles(
        self,
        step: Callable,
        fields: str,
        slots: DataFrame,
        seen: DataFrame,
        measures: Sequence[str],
    ) -> DataFrame:
        grid = self._grid()
        id_type = slots.schema["profile_id"].dataType.simpleString()
        sims = self.sims.selectExpr(
            "anchor_id AS source", "movie_id AS target", *measures
        )
        return map_tiles(
            step,
            f"profile_id {id_type}, {fields}",
            grid.n_tiles,
            stream_by="block",
            sims=grid.bundles_by_movie(sims, "target"),
            rated=grid.by_movie(self.rated.select("movie_id")),
            slots=grid.by_person(
                slots.selectExpr(
                    "profile_id", "stretch", "pos", "movie_id AS anchor_id", "rating"
                )
            ),
            seen=grid.by_both(seen),
        )

    def _grid(self) -> TileGrid:
        spark = self.slots.sparkSession
        sizes = self._sizes or (
            *self.slots.agg(F.count("*"), F.count_distinct("movie_id")).first(),
            self.rated.count(),
        )
        (n_slots, n_anchors, n_movies), max_rows, n_cores = (
            sizes,
            max_rows_per_task(spark),
            core_count(spark),
        )
        n_blocks = max(
            count_chunks(n_movies * n_anchors, max_rows),
            min(n_cores, count_chunks(n_movies, 256)),
        )
        n_shards = max(
            count_chunks(n_slots * count_chunks(n_movies, n_blocks), _REUSE * max_rows),
            count_chunks(n_slots, max_rows),
            min(
                count_chunks(n_cores, n_blocks),
                count_chunks(n_slots, _SLOTS_PER_STRETCH),
            ),
        )
        return TileGrid(["profile_id", "stretch"], n_shards, n_blocks)


def _anchors_to_slots(anchors: DataFrame) -> DataFrame:
    return anchors.selectExpr(
        "profile_id", "0 AS pos", "anchor_id AS movie_id", "0D AS rating"
    )


def _score_tile(
    sims: Rows,
    rated: pa.Table,
    slots: pa.Table,
    seen: pa.Table,
    step: _ScoringStep,
    measures: Sequence[str],
) -> Iterator[Columns]:
    slots = slots.sort_by(
        [(column, "ascending") for column in ("profile_id", "pos", "anchor_id")]
    )
    profile_ids, segments, positions, slot_movies, ratings = (
        column.to_numpy() for column in slots.columns
    )
    anchor_ids, slot_anchor_idx = np.unique(slot_movies, return_inverse=True)
    movie_ids = np.sort(rated["movie_id"].to_numpy())
    matrices = _as_matrices(sims, measures, anchor_ids, movie_ids)

    seen = seen.sort_by("profile_id")
    seen_profiles = seen["profile_id"].to_numpy()
    seen_idx = locate(movie_ids, seen["movie_id"])
    for start, stop in pairwise(
        [*np.union1d(run_starts(profile_ids), run_starts(segments)), len(slots)]
    ):
        rows, profile_id = slice(start, stop), profile_ids[start]
        excluded = seen_idx[
            seen_profiles.searchsorted(profile_id) : seen_profiles.searchsorted(
                profile_id, "right"
            )
        ]
        candidates = np.delete(np.arange(len(movie_ids)), excluded[excluded >= 0])
        if len(candidates):
            values = [
                np.ascontiguousarray(matrix[slot_anchor_idx[rows]].T[candidates])
                for matrix in matrices
            ]
            out = step(
                _ProfileBlock(
                    movie_ids[candidates],
                    slot_movies[rows],
                    positions[rows],
                    ratings[rows],
                    *values,
                )
            )
            yield {
                "profile_id": pa.repeat(
                    slots["profile_id"][start], len(out["movie_id"])
                ),
                **out,
            }


def _as_matrices(
    sims: Rows, measures: Sequence[str], anchors: np.ndarray, movies: np.ndarray
) -> np.ndarray:
    """Build an anchor-by-movie matrix for each measure in the bundled ``sims``, with -2 for undefined values."""
    # A padding row and column at index -1 absorb writes for ids that this tile does not need.
    matrices = np.full(
        (len(measures), len(anchors) + 1, len(movies) + 1), UNDEFINED_SIMILARITY
    )
    for chunk in unbundle_in_chunks(sims):
        cells = locate(anchors, chunk["source"]), locate(movies, chunk["target"])
        for matrix, measure in zip(matrices, measures):
            matrix[cells] = (
                chunk[measure].cast("double").fill_null(UNDEFINED_SIMILARITY).to_numpy()
            )
    return matrices[:, :-1, :-1]


def _find_nearest_neighbors(sims: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    slot_idx = np.argsort(-sims, axis=1, kind="stable")[:, :k]
    return slot_idx, np.take_along_axis(sims, slot_idx, axis=1)


def _predict(panel: _ProfileBlock, k: int, keep: int | None) -> Columns:
    slot_idx, sims = _find_nearest_neighbors(panel.sims, k)
    # Scale the weights to integers so they sum exactly and floating-point error does not break ties.
    weights = np.where(
        sims == UNDEFINED_SIMILARITY, 0.0, np.rint(sims * 10.0**SIMILARITY_PLACES)
    )
    scale = 10.0**PREDICTION_PLACES
    weighted_sum = (weights * panel.ratings[slot_idx]).sum(axis=1)
    total_weight = np.abs(weights).sum(axis=1)
    predictions = (
        round_half_up(weighted_sum * scale / np.maximum(total_weight, 1.0)) / scale
    )
    top_idx = (
        slice(None) if keep is None else np.argsort(-predictions, kind="stable")[:keep]
    )
    return {"movie_id": panel.movie_ids[top_idx], "prediction": predictions[top_idx]}


def _list_neighbors(panel: _ProfileBlock, k: int) -> Columns:
    slot_idx, sims = _find_nearest_neighbors(panel.sims, k)
    is_defined = sims != UNDEFINED_SIMILARITY
    (candidate_idx, rank_idx), slot_idx = np.nonzero(is_defined), slot_idx[is_defined]
    return {
        "movie_id": panel.movie_ids[candidate_idx],
        "rank": rank_idx.astype(np.int32) + 1,
        "pos": panel.positions[slot_idx],
        "anchor_id": panel.anchor_ids[slot_idx],
        "sim": sims[is_defined],
        "rating": panel.ratings[slot_idx],
    }


def _list_co_rated_pairs(panel: _ProfileBlock) -> Columns:
    is_co_rated = panel.n_common > 0
    (candidate_idx, slot_idx), sims = np.nonzero(is_co_rated), panel.sims[is_co_rated]
    return {
        "movie_id": panel.movie_ids[candidate_idx],
        "pos": panel.positions[slot_idx],
        "anchor_id": panel.anchor_ids[slot_idx],
        "n_common": panel.n_common[is_co_rated].astype(np.int64),
        "sim": pa.array(sims, mask=sims == UNDEFINED_SIMILARITY),
    }


def _list_vectors(panel: _ProfileBlock) -> Columns:
    anchor_ids = np.broadcast_to(panel.anchor_ids, panel.sims.shape)
    return {
        "movie_id": panel.movie_ids,
        "anchor_ids": to_vectors(anchor_ids),
        "sims": to_vectors(panel.sims),
    }


def _slice_tile(
    sims: Rows, rated: pa.Table, slots: pa.Table, seen: pa.Table
) -> Iterator[Columns]:
    if not (len(slots) and len(rated)):
        return
    slots = slots.sort_by(
        [("anchor_id", "ascending"), ("profile_id", "ascending")]
    ).combine_chunks()
    anchor_ids, slot_anchor_idx = np.unique(
        slots["anchor_id"].to_numpy(), return_inverse=True
    )
    profile_ids = slots["profile_id"].to_numpy()
    movie_ids = np.sort(rated["movie_id"].to_numpy())
    [matrix] = _as_matrices(sims, ["sim"], anchor_ids, movie_ids)

    seen = seen.sort_by("profile_id")
    seen_profiles = seen["profile_id"].to_numpy()
    seen_idx = locate(movie_ids, seen["movie_id"])
    chunk_size = count_chunks(_ENTRIES_PER_CHUNK, len(movie_ids))
    for start in range(0, len(slots), chunk_size):
        profiles = profile_ids[start : start + chunk_size]
        anchor_idx = slot_anchor_idx[start : start + chunk_size]
        stops = seen_profiles.searchsorted(profiles, "right")
        n_seen = stops - seen_profiles.searchsorted(profiles)
        excluded = seen_idx[
            np.repeat(stops - np.cumsum(n_seen), n_seen) + np.arange(n_seen.sum())
        ]
        # A padding column at index -1 absorbs writes for seen movies that have no ratings.
        is_candidate = np.ones((len(profiles), len(movie_ids) + 1), bool)
        is_candidate[np.repeat(np.arange(len(profiles)), n_seen), excluded] = False
        slot_idx, movie_idx = np.nonzero(is_candidate[:, :-1])
        yield {
            "profile_id": slots["profile_id"].chunk(0).take(start + slot_idx),
            "anchor_id": anchor_ids[anchor_idx[slot_idx]],
            "movie_id": movie_ids[movie_idx],
            "sim": matrix[anchor_idx[slot_idx], movie_idx],
        }
