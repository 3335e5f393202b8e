"""Connected components and k-core of the bipartite user-movie rating graph."""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwise.cluster.joins import Lookup, lookup_join
from reelwise.cluster.scratch import Scratch, materialize

CORE_MIN_DEGREE = 10

_PASSES_BY_ID = 3


def find_rating_graph_components(cells: DataFrame) -> DataFrame:
    """Return ``(kind, id, component, n_users, n_movies)`` for each user and movie.

    A component is identified by its smallest movie id. The graph is first projected onto movies by linking each
    user's movies to the one with the smallest id, so the iterations run on a graph that does not grow with the
    number of users.
    """
    min_movie_id = F.min("movie_id").over(Window.partitionBy("user_id"))
    edges = materialize(
        cells.select("user_id", "movie_id", min_movie_id.alias("home_id"))
    )
    labels = find_connected_components(
        edges.selectExpr("movie_id AS node", "home_id AS other")
    )

    users = edges.filter("movie_id = home_id").selectExpr(
        "'user' AS kind", "user_id AS id", "movie_id AS node"
    )
    nodes = lookup_join(users, labels, "node").unionByName(
        labels.selectExpr("'movie' AS kind", "node AS id", "*")
    )
    components = nodes.groupBy("label").agg(
        F.expr("min(node) AS component"),
        F.expr("count_if(kind = 'user') AS n_users"),
        F.expr("count_if(kind = 'movie') AS n_movies"),
    )
    return lookup_join(nodes, materialize(components), "label").select(
        "kind", "id", "component", "n_users", "n_movies"
    )


def find_k_core(cells: DataFrame, k: int = CORE_MIN_DEGREE) -> DataFrame:
    """Return the largest subset of cells in which every user and movie has degree at least ``k``.

    Degrees are returned as ``user_cells`` and ``movie_cells``. Each iteration prunes low-degree users and then
    movies, until no movie is removed. Cells are only counted per movie, never repartitioned by movie.
    """
    cells = cells.select("movie_id", "user_id", "rating")
    materialized_dfs = []
    with Scratch(cells.sparkSession) as scratch:
        while True:
            with_user_degree = cells.withColumn(
                "user_cells", F.count("*").over(Window.partitionBy("user_id"))
            )
            cells = scratch.store(
                with_user_degree.filter(f"user_cells >= {k:d}").drop("movie_cells")
            )
            movie_degrees = scratch.store(
                cells.groupBy("movie_id").agg(F.count("*").alias("movie_cells"))
            )
            scratch.free(*materialized_dfs)
            materialized_dfs, core_movies = [cells, movie_degrees], Lookup(
                movie_degrees.filter(f"movie_cells >= {k:d}")
            )
            cells = core_movies.join(cells, "movie_id")
            if core_movies.n_rows == movie_degrees.count():
                return scratch.keep(cells)


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, label)`` for every endpoint of the materialized edges ``(node, other)``.

    Connected nodes share a label. Each iteration merges every node into the first node, in some ordering, among
    itself and its neighbors. Early iterations order by id, which contracts a well-connected graph immediately.
    Later ones use a random order (Boegeholz et al., "In-database Connected Component Analysis", ICDE 2020), so
    even a long chain needs only a logarithmic number of iterations.
    """
    with Scratch(edges.sparkSession) as scratch:
        label_maps = []
        for iteration in count():
            label_map = Lookup(scratch.store(_select_merge_targets(edges, iteration)))
            label_maps.append(label_map)
            # Relabel one endpoint and reverse the edge; doing this twice relabels both endpoints.
            contracted = edges
            for _ in range(2):
                contracted = label_map.join(contracted, "node").selectExpr(
                    "other AS node", "label AS other"
                )
            contracted = scratch.store(contracted.filter("node != other").distinct())
            if iteration:
                scratch.free(edges)
            edges = contracted
            if edges.isEmpty():
                break

        labels = label_maps[0].table.toDF("origin", "node")
        for label_map in label_maps[1:]:
            labels = label_map.join(labels, "node", "left").selectExpr(
                "origin", "coalesce(label, node) AS node"
            )
        return scratch.keep(labels.toDF("node", "label"))


def _select_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    sort_key = "{}" if iteration < _PASSES_BY_ID else f"xxhash64({iteration}, {{}})"
    endpoints = edges.selectExpr(
        "explode(array(node, other)) AS end_node",
        f"IF({sort_key.format('node')} < {sort_key.format('other')}, node, other) AS first_node",
    )
    merge_target = F.expr(f"min_by(first_node, {sort_key.format('first_node')})")
    return endpoints.groupBy("end_node").agg(merge_target).toDF("node", "label")
