"""Test the cluster utilities for correctness and skew handling."""

import random
from collections import defaultdict
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelwise.cluster import files
from reelwise.cluster.joins import ChunkedJoinTable, Lookup
from reelwise.cluster.ranking import with_row_number
from reelwise.cluster.scratch import CHECKPOINT_DIR, Scratch, materialize, scratch_path
from reelwise.cluster.settings import BROADCAST_BYTES, TASK_ROWS
from reelwise.cluster.tiles import aligned_bucket
from reelwise.operators.matrix import centered_ratings, build_rating_matrix
from reelwise.operators.pairs import compute_pair_sums
from tests.support import configured, rows


@pytest.fixture
def fixed_partitions(spark):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


def largest_partition_share(df):
    partition_sizes = [
        n
        for _, n in rows(
            df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
        )
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_scratch_tables_are_written_to_checkpoint_dir(spark, tmp_path):
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {CHECKPOINT_DIR: str(tmp_path)}):
            materialized_df = materialize(spark.range(3))
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())
    assert rows(materialized_df) == [(0,), (1,), (2,)]


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    class FakeClusterSession:
        conf = {}
        sparkContext = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        scratch_path(FakeClusterSession(), "table")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit, is_small", [("1000", True), ("200", False)])
def test_lookup_matches_plain_join_above_and_below_broadcast_threshold(
    spark, how, limit, is_small
):
    facts_df = spark.range(60).selectExpr("nullif(id % 4, 3) AS key", "id % 2 AS fact")
    lookup_df = spark.createDataFrame(
        [(0, "a" * 200), (0, "b"), (1, None), (None, "c")], "key bigint, value string"
    )
    with configured(spark, {BROADCAST_BYTES: limit}):
        lookup = Lookup(lookup_df)
    assert lookup.is_small == is_small
    assert rows(lookup.join(facts_df, "key", how)) == rows(
        facts_df.join(lookup_df, "key", how)
    )


def test_large_lookup_distributes_identical_rows_across_partitions(
    spark, as_if_huge, fixed_partitions
):
    duplicates_df = spark.range(0, 6400, 1, 64).selectExpr("0L AS id")
    assert (
        largest_partition_share(Lookup(spark.range(5)).join(duplicates_df, "id")) < 0.4
    )


def test_chunked_join_matches_plain_join_and_splits_hot_key(spark, fixed_partitions):
    members_df = spark.range(330).selectExpr(
        "IF(id < 300, 0, id % 7) AS key", "id AS member"
    )
    others_df = members_df.toDF("key", "other")
    joined_df = ChunkedJoinTable(members_df, "key", rows_per_chunk=10).join(others_df)
    assert rows(joined_df) == rows(others_df.join(members_df, "key"))
    assert largest_partition_share(joined_df) < 0.4


def test_aligned_buckets_are_balanced_and_bounded_per_partition(
    spark, fixed_partitions
):
    shuffled_df = spark.range(20_000).repartition("id")
    bucketed_df = shuffled_df.select(
        F.spark_partition_id().alias("task"),
        aligned_bucket(spark, "id", 20).alias("bucket"),
    )
    assert dict(rows(bucketed_df.groupBy("bucket").count())) == pytest.approx(
        dict.fromkeys(range(20), 1000), rel=0.15
    )
    assert max(n for _, n in rows(bucketed_df.distinct().groupBy("task").count())) == 3


def test_centered_matrix_partitions_stay_balanced_with_user_and_movie_skew(
    spark, fixed_partitions
):
    ratings_df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, 1, id % 5000) AS user_id",
        "IF(id % 3 = 1, 1, pmod(xxhash64(id), 200)) AS movie_id",
        "double(id % 5 + 1) AS rating",
        "id AS ts",
    )
    assert (
        largest_partition_share(centered_ratings(build_rating_matrix(ratings_df)))
        < 0.15
    )


@pytest.mark.parametrize("n", [0, 1, 5000])
def test_rows_are_numbered_across_partitions(spark, fixed_partitions, n):
    input_df = spark.range(n).selectExpr("int(id % 3 = 0) AS level", "id")
    numbered_df = with_row_number(input_df, [F.desc("level"), "id"], "place")
    assert rows(numbered_df, "place", "id") == list(
        enumerate(sorted(range(n), key=lambda i: (i % 3 != 0, i)), 1)
    )


@pytest.mark.parametrize("limit", ["4000000", "700"])
@pytest.mark.parametrize("anchors", [None, {0, 3, 4, 50, 9999}])
def test_pair_sums_match_brute_force(spark, limit, anchors):
    rng = random.Random(5)
    # Item 0 is in every group, and group 0 contains every item.
    groups = [range(300)] + [
        [0, *sorted(rng.sample(range(1, 300), rng.randrange(6)))] for _ in range(600)
    ]
    values = {
        (group, item): float(rng.randint(-2, 2))
        for group, items in enumerate(groups)
        for item in items
    }
    expected = defaultdict(lambda: np.zeros(6))
    for group, items in enumerate(groups):
        for a, b in combinations(items, 2):
            if anchors is None or {a, b} & anchors:
                x, y = values[group, a], values[group, b]
                expected[a, b] += 1, x * y, x * x, y * y, x != 0, y != 0

    entries_df = spark.createDataFrame(
        [(*key, value) for key, value in values.items()], "g bigint, i bigint, v double"
    )
    anchor_rows = [(item, True) for item in anchors or []]
    anchor_lookup = (
        Lookup(spark.createDataFrame(anchor_rows, "i bigint, is_anchor boolean"))
        if anchors
        else None
    )
    with configured(spark, {TASK_ROWS: limit}):
        pair_sums_df = compute_pair_sums(
            entries_df, "g", "i", "v", count_nonzero=True, anchors=anchor_lookup
        )
    assert rows(pair_sums_df) == sorted(
        (*pair, *totals) for pair, totals in expected.items()
    )


def test_scratch_deletes_temporary_tables_and_retains_results(spark):
    def get_table_dir(df):
        return df.inputFiles()[0].rpartition("/")[0]

    original_settings = spark.conf.getAll
    with Scratch(spark) as scratch:
        freed_df = scratch.store(spark.range(1))
        temp_df = scratch.store(spark.range(2))
        result_df = scratch.keep(spark.range(3))
        scratch.free(freed_df)
        assert [
            files.exists(spark, get_table_dir(df)) for df in (freed_df, temp_df)
        ] == [False, True]
    assert not files.exists(spark, get_table_dir(temp_df))
    assert result_df.count() == 3
    assert all(spark.conf.get(key) == value for key, value in original_settings.items())


def test_stored_lookup_size_estimate_matches_scanned_lookup(spark):
    for df in spark.range(100).selectExpr(
        "id", "repeat('x', 100) AS text"
    ), spark.range(0):
        for limit in 13_199, 13_200:
            with configured(spark, {BROADCAST_BYTES: str(limit)}):
                scanned, stored = Lookup(df), Lookup.stored(df)
            assert (stored.n_rows, stored.is_small) == (
                scanned.n_rows,
                scanned.is_small,
            )
            assert stored.is_small == (limit == 13_200 or not stored.n_rows)
