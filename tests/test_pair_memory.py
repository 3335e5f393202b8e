"""Computing a tile's pairwise products needs little memory beyond its input entries."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from reelwise.cluster.joins import Lookup
from reelwise.functions.arrays import to_vectors
from reelwise.operators import pairs
from reelwise.plans import activity, activity_sql, matrices, matrices_sql
from tests.support import assert_same_rows, configured, rows, fetch_sql_rows


def test_dense_tile_memory_per_entry_is_bounded():
    n_groups, n_items = 100_000, 10
    group, item = np.divmod(np.arange(n_groups * n_items).reshape(100, -1), n_items)
    arrays = {"group_id": group, "item": item, "value": np.ones(item.shape)}
    packed_rows = pa.table(
        {name: to_vectors(array) for name, array in arrays.items()}
        | {"side": np.zeros(100, np.int8)}
    )
    tracemalloc.start()
    try:
        sums = list(pairs._multiply_tile(packed_rows, ["xy", "xx", "yy"]))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    for name in "n_common", "xy", "xx", "yy":
        assert (
            np.concatenate([batch[name] for batch in sums]).tolist() == [n_groups] * 45
        )
    assert peak_bytes < 40 * n_groups * n_items


@pytest.fixture
def in_slices(spark, monkeypatch):
    """Return a function that runs a query with tiny slices and Arrow batches, and asserts that slicing was used."""

    def run_query(query):
        stream_keys = []
        original_map_tiles = pairs.map_tiles

        def spy_map_tiles(step, schema, n_tiles, stream_by=None, **inputs):
            stream_keys.append(stream_by)
            return original_map_tiles(step, schema, n_tiles, stream_by, **inputs)

        with monkeypatch.context() as patch, configured(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
        ):
            patch.setattr(pairs, "_ENTRIES_PER_SLICE", 10)
            patch.setattr(pairs, "map_tiles", spy_map_tiles)
            result = rows(query())
        assert "slice" in stream_keys
        return result

    return run_query


def make_slices(n_slices, n_groups, n_items):
    """Yield one record batch per slice, with ``n_groups`` groups that each contain every item."""
    for slice_id in range(n_slices):
        group, item = np.divmod(
            np.arange(n_groups * n_items).reshape(n_groups, -1), n_items
        )
        arrays = {
            "group_id": group + slice_id * n_groups,
            "item": item,
            "value": np.ones(item.shape),
        }
        metadata_cols = {
            "side": np.zeros(n_groups, np.int8),
            "slice": np.full(n_groups, slice_id),
        }
        yield pa.record_batch(
            {name: to_vectors(array) for name, array in arrays.items()} | metadata_cols
        )


def measure_peak_memory(n_slices, n_groups, n_items, terms):
    tracemalloc.start()
    try:
        sums = pairs._multiply_slices(make_slices(n_slices, n_groups, n_items), terms)
        totals = sum(
            np.array([batch[name].sum() for name in ["n_common", *terms]])
            for batch in sums
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert set(totals) == {n_slices * n_groups * n_items * (n_items - 1) // 2}
    return peak_bytes


def test_sliced_tile_memory_does_not_grow_with_group_count():
    small_input_peak, large_input_peak = (
        measure_peak_memory(n_slices, 5000, 10, ["xy", "xx", "yy"])
        for n_slices in (3, 30)
    )
    assert large_input_peak < 1.1 * small_input_peak


def test_sliced_pair_sums_match_unsliced_with_anchors(spark, in_slices):
    sampled_ids = spark.range(0, 3000, 1, 2).filter("pmod(xxhash64(id), 8) = 0")
    entries = sampled_ids.selectExpr(
        "id DIV 50 AS g", "id % 50 AS i", "double(id % 7 - 3) AS v"
    )
    anchors = Lookup(spark.range(0, 50, 3).selectExpr("id AS i", "true AS is_anchor"))

    def compute_sums():
        return pairs.compute_pair_sums(
            entries, "g", "i", "v", count_nonzero=True, anchors=anchors
        )

    assert in_slices(compute_sums) == rows(compute_sums())


def test_audience_overlap_matches_sql_when_sliced_by_user(spark, odd_data, in_slices):
    overlaps = in_slices(lambda: activity.genre_audience_overlap(spark, odd_data))
    assert_same_rows(
        overlaps, fetch_sql_rows(odd_data, activity_sql.GENRE_AUDIENCE_OVERLAP)
    )


def test_similarity_matrix_matches_sql_when_sliced_by_user(spark, odd_data, in_slices):
    similarities = in_slices(lambda: matrices.movie_similarity_matrix(spark, odd_data))
    assert_same_rows(
        similarities, fetch_sql_rows(odd_data, matrices_sql.MOVIE_SIMILARITY_MATRIX)
    )


def test_refresh_aggregation_memory_per_pair_is_bounded():
    assert (
        measure_peak_memory(2, 1, 1500, ["xy", "xx", "yy", "n_x", "n_y"]) < 44 * 1500**2
    )
