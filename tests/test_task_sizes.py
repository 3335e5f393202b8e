"""Check that task count scales with data volume while task size stays bounded."""

import re

import pytest

from reelwise.cluster import settings
from reelwise.models import gram, regression, search, segments
from reelwise.operators import likes
from tests.samples import create_df
from tests.support import rows


@pytest.fixture
def cells(spark, monkeypatch):
    """Return 120 rating matrix entries, with ``LIGHT_ROWS`` lowered to ten rows per task."""
    monkeypatch.setattr(settings, "LIGHT_ROWS", 10)
    return spark.range(0, 120, 1, 1).selectExpr(
        "id DIV 3 AS user_id", "id % 3 AS movie_id", "4D AS rating"
    )


def record_tile_counts(monkeypatch, module):
    tile_counts = []
    original_map_tiles = module.map_tiles

    def map_tiles_spy(step, schema, n_tiles, **inputs):
        tile_counts.append(n_tiles)
        return original_map_tiles(step, schema, n_tiles, **inputs)

    monkeypatch.setattr(module, "map_tiles", map_tiles_spy)
    return tile_counts


def test_gram_matrix_shard_count_scales_with_rows(spark, cells, monkeypatch):
    tile_counts = record_tile_counts(monkeypatch, gram)
    gram_matrix = gram.build_gram_matrix(
        cells.withColumnRenamed("rating", "value"), 120, 3, 1
    )
    ones = gram_matrix.panel(
        spark.range(3).selectExpr("id AS movie_id", "array(1D) AS vector")
    )
    assert gram_matrix.times(ones).tolist() == [[120 * 16]] * 3
    assert tile_counts == [12]


def test_frequent_liked_sets_shard_count_scales_with_rows(cells, monkeypatch):
    tile_counts = record_tile_counts(monkeypatch, likes)
    itemsets = rows(
        likes.frequent_liked_sets(cells.drop("rating")), "movie_ids", "n_users"
    )
    assert itemsets == [("0,1", 40), ("0,1,2", 40), ("0,2", 40), ("1,2", 40)]
    assert tile_counts == [12, 12]


def test_search_shard_count_accounts_for_exclusions(spark, cells, monkeypatch):
    tile_counts = record_tile_counts(monkeypatch, search)
    queries = spark.range(40).selectExpr("id AS query_id", "array(1D) AS vector")
    movies = spark.range(5).selectExpr("id AS movie_id", "array(double(-id)) AS vector")
    top_movies = search.find_top_movies_by_dot_product(
        queries, movies, cells.withColumnRenamed("user_id", "query_id"), 1, 6
    )
    assert rows(top_movies) == [(query, 1, 3, -3.0) for query in range(40)]
    assert tile_counts == [12]


def get_user_shuffle_partition_counts(df, capsys):
    df.explain()
    return re.findall(
        r"Exchange hashpartitioning\(user_id[^)]*, (\d+)\)", capsys.readouterr().out
    )


def test_genre_shares_partition_count_scales_with_exploded_genre_rows(
    spark, cells, capsys
):
    genre_shares = segments.compute_genre_shares(
        cells,
        create_df(spark, "movies", [(movie, None, "a|b") for movie in range(3)]),
        3,
    )
    assert get_user_shuffle_partition_counts(genre_shares, capsys) == ["24"]
    assert rows(genre_shares) == [
        (user, 3, genre, 0.5) for user in range(40) for genre in "ab"
    ]


def test_rating_features_partition_count_scales_with_exploded_genre_rows(
    spark, cells, capsys
):
    movies = create_df(spark, "movies", [(movie, None, "a|b") for movie in range(2)])
    features = regression.build_rating_features(
        cells, movies, spark.range(1).selectExpr("id AS user_id", "9L AS movie_id")
    )
    assert get_user_shuffle_partition_counts(features, capsys) == ["20"]
    assert features.count() == 121
