"""Exact maximum inner product search over movie vectors."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.cluster.ranking import top_n_per_group
from reelwise.cluster.settings import light_shard_count, count_chunks, max_rows_per_task
from reelwise.cluster.tiles import Columns, TileGrid, map_tiles
from reelwise.functions.arrays import locate, to_matrix
from reelwise.functions.numeric import round_half_up

_SCORES_PER_CHUNK = 1 << 18
# The per-task row limit is divided by this factor to size each block of movies.
_BLOCK_SHARE = 100


def find_top_movies_by_dot_product(
    queries: DataFrame, movies: DataFrame, excluded: DataFrame, n: int, decimals: int
) -> DataFrame:
    """Return ``(query_id, rank, movie_id, score)`` for the top ``n`` movies per query.

    The score is the dot product rounded to ``decimals`` places. ``queries`` and ``movies`` are materialized tables with
    an id and a ``vector``; ``excluded`` holds the distinct ``(query_id, movie_id)`` pairs to skip. Each task multiplies
    a shard of queries by a block of movies and emits only top-n candidates, which avoids a full cross join.
    """
    spark = queries.sparkSession
    n_blocks = count_chunks(movies.count() * _BLOCK_SHARE, max_rows_per_task(spark))
    grid = TileGrid(
        ["query_id"],
        light_shard_count(spark, max(queries.count() * n, excluded.count())),
        n_blocks,
    )
    candidates = map_tiles(
        partial(_search_tile, n=n, slack=10.0**-decimals),
        "query_id bigint, movie_id bigint, product double",
        grid.n_tiles,
        queries=grid.by_person(queries.select("query_id", "vector")),
        movies=grid.by_movie(movies.select("movie_id", "vector")),
        excluded=grid.by_both(excluded.select("query_id", "movie_id")),
    )
    scores = candidates.withColumn("score", round_half_up("product", decimals))
    top_movies = top_n_per_group(scores, ["query_id"], [F.desc("score"), "movie_id"], n)
    return top_movies.select("query_id", "rank", "movie_id", "score")


def _search_tile(
    queries: pa.Table, movies: pa.Table, excluded: pa.Table, n: int, slack: float
) -> Iterator[Columns]:
    if not (len(queries) and len(movies)):
        return
    queries = queries.sort_by("query_id")
    movies = movies.sort_by("movie_id")
    query_ids = queries["query_id"].to_numpy()
    query_vectors = to_matrix(queries["vector"])
    movie_ids = movies["movie_id"].to_numpy()
    movie_vectors = to_matrix(movies["vector"])
    row = locate(query_ids, excluded["query_id"])
    column = locate(movie_ids, excluded["movie_id"])
    n_movies = len(movie_ids)
    excluded_idx = np.sort((row * n_movies + column)[(row >= 0) & (column >= 0)])

    chunk_size = count_chunks(_SCORES_PER_CHUNK, n_movies)
    cutoff_idx = max(n_movies - n, 0)
    for start in range(0, len(query_ids), chunk_size):
        products = query_vectors[start : start + chunk_size] @ movie_vectors.T
        first, last = excluded_idx.searchsorted(
            [start * n_movies, (start + chunk_size) * n_movies]
        )
        products.ravel()[excluded_idx[first:last] - start * n_movies] = -np.inf
        is_candidate = (
            products
            > np.partition(products, cutoff_idx, axis=1)[:, [cutoff_idx]] - slack
        )
        row, column = np.divmod(np.flatnonzero(is_candidate), n_movies)
        yield {
            "query_id": query_ids[start + row],
            "movie_id": movie_ids[column],
            "product": products[row, column],
        }
