"""Tests for incremental merges and partial overwrites, including interrupted runs and replayed batches."""

import pytest

from reelwise.jobs.exports import write_similarity_slices, write_yearly_leaderboards
from reelwise.jobs.merges import CurrentCatalog, CurrentRatings
from reelwise.operators.genres import genre_top_users
from reelwise.operators.profiles import get_profile_slots
from reelwise.operators.similarity import CenteredMatrix
from reelwise.sources.versioned import KeyedTable, MergeTable
from tests.samples import (
    FOUR_RATERS,
    NEW_YEAR_2021,
    create_df,
    make_rating_rows,
    make_profile_rows,
)
from tests.support import rows, stopped_before_commit


def test_keyed_table_upserts_and_deletes_keys_across_compactions(spark, tmp_path):
    schema = "key int, value string"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], compact_after=2)
    assert rows(table.read()) == []
    table.upsert(
        "a", spark.createDataFrame([(1, "x"), (1, "y"), (2, "x"), (3, "x")], schema)
    )
    table.upsert(
        "b",
        spark.createDataFrame([(1, "z")], schema),
        cleared=spark.createDataFrame([(1,), (2,)], "key int"),
    )
    assert rows(table.read()) == [(1, "z"), (3, "x")]
    with stopped_before_commit("-c/"):
        table.upsert("c", spark.createDataFrame([(1, "lost")], schema))
    table.upsert("d", spark.createDataFrame([(2, "back"), (3, "new")], schema))
    assert rows(table.read()) == [(1, "z"), (2, "back"), (3, "new")]
    assert [version.label for version in table.versions()] == ["a", "b", "whole", "d"]


def test_merge_table_skips_applied_labels_across_compactions(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").sum("id").toDF("key", "id")

    table = MergeTable(
        spark,
        str(tmp_path),
        "key string, id bigint",
        ["key"],
        sum_by_key,
        compact_after=2,
    )
    for label in "abcabd":
        table.add_once(
            label,
            spark.range(1, 2).selectExpr(
                f"explode(array('all', '{label}')) AS key", "id"
            ),
        )
    assert rows(table.read()) == [("a", 1), ("all", 4), ("b", 1), ("c", 1), ("d", 1)]
    assert [version.label for version in table.versions()[-2:]] == ["whole", "d"]
    for label in "../elsewhere", "whole":
        with pytest.raises(ValueError, match="label"):
            table.add_once(label, spark.range(1))


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 1, 2, 0, 1]])
def test_ratings_merge_is_idempotent_and_order_independent(spark, tmp_path, order):
    batches = [
        [(1, 1, 3.0, 10), (1, 2, 3.0, 10), (1, 3, 5.0, 10), (1, 4, 1.0, None)],
        [
            (1, 1, 0.0, 20),
            (1, 2, 4.0, 20),
            (2, 1, 2.0, 20),
            (2, 1, 2.5, 20),
            (None, 1, 2.0, 20),
        ],
        [(1, 1, 5.0, 15), (1, 2, 1.0, None), (1, 3, 2.0, 10), (1, 4, 0.5, -5)],
    ]
    current = CurrentRatings(spark, str(tmp_path))
    for batch_no in order:
        current.merge(batch_no, create_df(spark, "ratings", batches[batch_no]))
    with stopped_before_commit():
        current.merge(
            3, create_df(spark, "ratings", [(1, 2, 0.0, 99), (None, None, None, None)])
        )
    assert rows(current.read()) == [
        (1, 2, 4.0, 20, 1),
        (1, 3, 2.0, 10, 2),
        (1, 4, 0.5, -5, 2),
        (2, 1, 2.5, 20, 1),
    ]
    assert rows(current.quarantine()) == [(None, 1, 2.0, 20, 1)]


def test_interrupted_catalog_merge_is_fully_applied_on_retry(spark, tmp_path):
    updates = create_df(
        spark, "movie_updates", [(4, 1, None, "Noir", 1), (5, 3, "New", None, 1)]
    )
    catalog = CurrentCatalog(spark, str(tmp_path))
    catalog.initialize(
        create_df(
            spark,
            "movies",
            [(1, "Old", "Drama"), (2, None, "A"), (2, "Z", None), (2, "Z", "B")],
        )
    )
    with stopped_before_commit():
        catalog.merge(1, updates)
    assert rows(catalog.read(), "status") == [("kept",), ("kept",)]
    CurrentCatalog(spark, str(tmp_path)).merge(1, updates)
    assert rows(catalog.read()) == [
        (1, None, "Noir", 4, "updated"),
        (2, "Z", "B", None, "kept"),
        (3, "New", None, 5, "inserted"),
    ]


def test_backfill_overwrites_only_selected_years(spark, tmp_path):
    movies = create_df(spark, "movies", [(1, "Title", "Drama")])
    initial_df = create_df(
        spark,
        "ratings",
        [(1, 1, 3.0, ts) for ts in (NEW_YEAR_2021 - 1, NEW_YEAR_2021, 0)],
    )
    corrected_df = create_df(
        spark, "ratings", [(2, 1, 3.0, ts) for ts in (NEW_YEAR_2021 - 1, NEW_YEAR_2021)]
    )
    write_yearly_leaderboards(initial_df, movies, str(tmp_path))
    table = write_yearly_leaderboards(
        corrected_df, movies, str(tmp_path), years=[2021, 1970]
    )
    assert rows(table, "year", "user_id") == [(2020, 1), (2021, 2)]


def test_backfill_overwrites_only_selected_similarity_slice(spark, tmp_path):
    def build_matrix(ratings_by_user):
        return CenteredMatrix.of_ratings(
            create_df(spark, "ratings", make_rating_rows(ratings_by_user))
        )

    slots = get_profile_slots(
        create_df(
            spark,
            "profile_ratings",
            make_profile_rows(1, [(10, 5), (20, 2)]) + make_profile_rows(2, [(10, 1)]),
        )
    )
    before = rows(
        write_similarity_slices(slots, build_matrix(FOUR_RATERS), str(tmp_path))
    )
    slice_keys = spark.createDataFrame([(1, 10)], "profile_id bigint, anchor_id bigint")
    after = rows(
        write_similarity_slices(
            slots, build_matrix({1: {10: 5, 20: 1, 30: 1}}), str(tmp_path), slice_keys
        )
    )
    assert after == [(1, 10, 30, -1.0), *(row for row in before if row[:2] != (1, 10))]
