"""Check that scoring a tile uses little memory beyond its similarity matrix."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from reelwise.cluster.tiles import (
    STREAMING_BUNDLE_SIZE,
    TileGrid,
    map_tiles,
    unbundle_rows,
)
from reelwise.functions.arrays import to_vectors
from reelwise.operators import scoring
from reelwise.plans import recommending, recommending_sql
from tests.support import assert_matches_sql, configured, rows

SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}


def test_score_tile_builds_similarity_matrix_with_bounded_memory():
    ids = np.arange(1000)
    source, target = np.meshgrid(ids, ids)
    sims = pa.table(
        {
            "source": to_vectors(source),
            "target": to_vectors(target),
            "sim": to_vectors(target / 1000),
        }
    )
    slots = pa.table(
        {
            "profile_id": ids,
            "stretch": 0 * ids,
            "pos": 0 * ids,
            "anchor_id": ids,
            "rating": 1.0 * ids,
        }
    )
    tables = (
        sims,
        pa.table({"movie_id": ids}),
        slots,
        pa.table({"profile_id": ids, "movie_id": 0 * ids}),
    )
    tracemalloc.start()
    try:
        panels = scoring._score_tile(
            *tables,
            lambda panel: {"movie_id": panel.movie_ids, "sim": panel.sims},
            ["sim"]
        )
        n_correct = sum(
            np.array_equal(panel["sim"][:, 0], ids[1:] / 1000) for panel in panels
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n_correct == len(ids)
    assert peak_bytes < 12 * source.size


def test_map_tiles_streams_large_input_in_small_batches_after_other_inputs(spark):
    def count_rows(large, small):
        batch_sizes = [len(unbundle_rows(batch)) for batch in large]
        yield {
            "n_large": [sum(batch_sizes)],
            "n_small": [len(small)],
            "is_short": [max(batch_sizes) <= 3 * STREAMING_BUNDLE_SIZE],
        }

    grid = TileGrid(["profile_id"], 2, 1)
    movies = spark.range(0, 5000, 1, 2).toDF("movie_id")
    inputs = {
        "large": grid.bundles_by_movie(movies.toDF("target"), "target"),
        "small": grid.by_movie(movies.limit(10)),
    }
    with configured(spark, SMALL_BATCH_CONF):
        counts = rows(
            map_tiles(
                count_rows,
                "n_large bigint, n_small bigint, is_short boolean",
                2,
                "block",
                **inputs
            )
        )
    assert counts == [(5000, 10, True)] * 2


@pytest.fixture
def streamed_similarities(spark, monkeypatch):
    """Use small Arrow batches and fail any task that receives its similarities as a fully materialized table."""
    original_as_matrices = scoring._as_matrices

    def checked_as_matrices(sims, *args):
        if isinstance(sims, pa.Table):
            raise TypeError("a task holds all its similarities as rows")
        return original_as_matrices(sims, *args)

    monkeypatch.setattr(scoring, "_as_matrices", checked_as_matrices)
    with configured(spark, SMALL_BATCH_CONF):
        yield


def test_recommend_by_genre_uses_streamed_similarities(
    spark, odd_data, streamed_similarities
):
    assert_matches_sql(
        recommending.recommend_by_genre(spark, odd_data),
        odd_data,
        recommending_sql.RECOMMEND_BY_GENRE,
    )


def test_recommendation_exposure_uses_streamed_similarities(
    spark, odd_data, streamed_similarities
):
    exposure = recommending.recommendation_exposure(spark, odd_data)
    assert_matches_sql(exposure, odd_data, recommending_sql.RECOMMENDATION_EXPOSURE)
