"""Reference SQL for :mod:`reelwise.plans.matrices`."""

from reelwise.plans.common_sql import CELLS_CTE, LINKS_CTE, LOG_CTE, TITLES_CTE

_WITH_CLAUSE = f"WITH {LOG_CTE}, {TITLES_CTE}, {CELLS_CTE}, {LINKS_CTE}"
_LIKES_CTE = "likes AS (SELECT DISTINCT user_id, movie_id FROM log WHERE user_id > 0 AND rating >= 4)"

RATING_MATRIX = f"{_WITH_CLAUSE} SELECT movie_id, user_id, rating, n_rows FROM cells"

USER_MEANS = f"{_WITH_CLAUSE} SELECT * FROM means"

CENTERED_RATINGS = (
    f"{_WITH_CLAUSE} SELECT movie_id, user_id, user_mean, deviation FROM deviations"
)

MOVIE_VECTORS = f"""{_WITH_CLAUSE}
SELECT movie_id, user_id // 100000 - (user_id % 100000 < 0)::INT AS block,
       list(user_id ORDER BY user_id) AS user_ids, list(rating ORDER BY user_id) AS ratings
FROM cells GROUP BY ALL"""

RATING_MATRIX_SHAPE = f"""{_WITH_CLAUSE}
SELECT count(DISTINCT movie_id) AS n_rows, count(*) AS n_cells,
       max(movie_id) + 1 AS row_extent, max(user_id) + 1 AS col_extent
FROM cells"""

USER_COLUMN_SUMMARY = f"""{_WITH_CLAUSE}
SELECT user_id, count(*) FILTER (rating <> 0) AS nnz, sum(rating) / (SELECT count(*) FROM rated) AS dense_mean,
       avg(rating) FILTER (rating <> 0) AS rated_mean
FROM cells GROUP BY user_id"""

MOVIE_SIMILARITY_MATRIX = f"""{_WITH_CLAUSE}
SELECT movie_id AS movie_a, anchor_id AS movie_b, n_common, sim FROM sims WHERE movie_id < anchor_id"""

SIMILAR_MOVIES = f"""{_WITH_CLAUSE}
SELECT links.movie_id, rank, similar_id, title, n_common, sim, weight
FROM links LEFT JOIN titles ON similar_id = titles.movie_id"""

ALSO_LIKED_RULES = f"""WITH {LOG_CTE}, {_LIKES_CTE},
fans AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS n FROM likes)
SELECT a.movie_id, b.movie_id AS also_id, count(*) AS n_both, count(*) / a.n AS confidence,
       count(*) / a.n * (SELECT count(DISTINCT user_id) FROM likes) / b.n AS lift
FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
GROUP BY a.movie_id, b.movie_id, a.n, b.n HAVING count(*) >= 5"""

FREQUENT_LIKED_SETS = f"""WITH RECURSIVE {LOG_CTE}, {_LIKES_CTE},
keen AS (SELECT count(*) AS n FROM (SELECT user_id FROM likes GROUP BY user_id HAVING count(*) >= 2)),
sets AS (
    SELECT [movie_id] AS ids, list(user_id) AS fans FROM likes GROUP BY movie_id
    UNION ALL
    SELECT list_append(ids, movie_id), list(user_id)
    FROM (SELECT ids, unnest(fans) AS user_id FROM sets) JOIN likes USING (user_id) WHERE movie_id > ids[-1]
    GROUP BY ids, movie_id HAVING count(*) >= 5 AND 100 * count(*) >= (SELECT n FROM keen))
SELECT array_to_string(ids, ',') AS movie_ids, len(ids)::INT AS n_movies, len(fans) AS n_users,
       len(fans) / (SELECT n FROM keen) AS support
FROM sets WHERE len(ids) >= 2"""

RATED_NEXT_MOVIES = f"""WITH {LOG_CTE}, {TITLES_CTE},
timed AS (
    SELECT user_id, movie_id, min(ts) AS first_ts FROM log WHERE user_id >= 1
    GROUP BY ALL HAVING max(rating) <> 0 AND min(ts) IS NOT NULL),
moments AS (
    SELECT user_id, if(count(*) = 1, min(movie_id), NULL) AS movie_id,
           row_number() OVER (PARTITION BY user_id ORDER BY first_ts) AS place
    FROM timed GROUP BY user_id, first_ts),
moves AS (
    SELECT a.movie_id, b.movie_id AS next_id, count(*) AS n_users
    FROM moments a JOIN moments b ON a.user_id = b.user_id AND a.place + 1 = b.place
    WHERE a.movie_id IS NOT NULL AND b.movie_id IS NOT NULL GROUP BY ALL)
SELECT m.movie_id, (row_number() OVER (PARTITION BY m.movie_id ORDER BY n_users DESC, next_id))::INT AS rank,
       next_id, title, n_users, n_users / sum(n_users) OVER (PARTITION BY m.movie_id) AS share
FROM moves m LEFT JOIN titles ON next_id = titles.movie_id QUALIFY rank <= 10"""
