"""Brute-force reference implementations for checking the library's results on small inputs."""

from collections import defaultdict

import numpy as np

from reelwise.plans.common_sql import CATALOG_CTE, CELLS_CTE, LOG_CTE, TAGS_CTE
from tests.support import fetch_sql_rows


def load_nonzero_user_ratings(data_dir):
    """Return ``{(user, movie): rating}``, excluding the guest user and zero ratings."""
    statement = f"WITH {LOG_CTE}, {CELLS_CTE} SELECT user_id, movie_id, rating FROM cells WHERE user_id > 0 AND rating <> 0"
    return {
        (user, movie): rating
        for user, movie, rating in fetch_sql_rows(data_dir, statement)
    }


def split(data_dir):
    """Return ``(train, holdout)``, holding out the latest rating of each user with at least five nonzero ratings."""
    statement = f"""WITH {LOG_CTE}, {CELLS_CTE}
        SELECT user_id, last(movie_id ORDER BY last_ts NULLS FIRST, movie_id) FROM cells
        WHERE user_id > 0 AND rating <> 0 GROUP BY user_id HAVING count(*) >= 5"""
    train = load_nonzero_user_ratings(data_dir)
    holdout = {pair: train.pop(pair) for pair in fetch_sql_rows(data_dir, statement)}
    return train, holdout


def group_by_key(pairs):
    """Group ``(key, value)`` pairs into ``{key: {value, ...}}``."""
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def load_genres_by_movie(data_dir):
    return group_by_key(
        fetch_sql_rows(data_dir, f"WITH {CATALOG_CTE}, {TAGS_CTE} SELECT * FROM tags")
    )


def to_dense_matrix(cells):
    """Convert ``{(user, movie): value}`` to sorted users, sorted movies and a dense user-by-movie matrix."""
    users, row_indices = np.unique([user for user, _ in cells], return_inverse=True)
    movies, column_indices = np.unique(
        [movie for _, movie in cells], return_inverse=True
    )
    matrix = np.zeros((len(users), len(movies)))
    matrix[row_indices, column_indices] = list(cells.values())
    return users.tolist(), movies.tolist(), matrix


def components(cells):
    edges = [(("user", user), ("movie", movie)) for user, movie in cells]
    neighbors = group_by_key(edges + [(b, a) for a, b in edges])
    unvisited, result = set(neighbors), []
    while unvisited:
        members, frontier = set(), {next(iter(unvisited))}
        while frontier:
            members |= frontier
            frontier = set().union(*(neighbors[node] for node in frontier)) - members
        unvisited -= members
        movies = [node_id for node_type, node_id in members if node_type == "movie"]
        result += [
            (*node, min(movies), len(members) - len(movies), len(movies))
            for node in members
        ]
    return result


def centrality(cells):
    _, movies, likes = to_dense_matrix(
        {pair: 1 for pair, rating in cells.items() if rating >= 4}
    )
    transition_matrix = (likes / likes.sum(axis=0)).T @ (
        likes / likes.sum(axis=1, keepdims=True)
    )
    scores = np.linalg.solve(
        np.eye(len(movies)) - 0.85 * transition_matrix.T,
        np.full(len(movies), 0.15 / len(movies)),
    )
    return list(zip(movies, likes.sum(axis=0).astype(int).tolist(), scores.tolist()))


def baselines(cells):
    users, movies, _ = to_dense_matrix(cells)
    nodes = [("user", user) for user in users] + [("movie", movie) for movie in movies]
    design = np.array(
        [
            [node in (("user", user), ("movie", movie)) for node in nodes]
            for user, movie in cells
        ],
        float,
    )
    ratings = np.array(list(cells.values()))
    biases = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(nodes)),
        design.T @ (ratings - ratings.mean()),
    )
    baseline_ratings = np.clip(ratings.mean() + biases, 0.5, 5)
    return [
        (*node, int(n), float(baseline))
        for node, n, baseline in zip(nodes, design.sum(axis=0), baseline_ratings)
    ]


def spectrum(centered_ratings):
    matrix = to_dense_matrix(centered_ratings)[2]
    singular_values = np.pad(np.linalg.svd(matrix, compute_uv=False), (0, 10))[:10]
    return list(
        zip(
            range(1, 11),
            singular_values.tolist(),
            (np.cumsum(singular_values**2) / (matrix**2).sum()).tolist(),
        )
    )


def find_lookalike_pairs(cells):
    movie_sets = {
        user: movies
        for user, movies in group_by_key(cells).items()
        if len(movies) >= 10
    }
    overlaps = (
        (a, b, len(movie_sets[a] & movie_sets[b]))
        for a in movie_sets
        for b in movie_sets
        if a < b
    )
    pairs = (
        (a, b, n, n / (len(movie_sets[a]) + len(movie_sets[b]) - n))
        for a, b, n in overlaps
    )
    return {pair for pair in pairs if pair[3] >= 0.8}
