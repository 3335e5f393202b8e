"""SQL equivalents of the plans in :mod:`reelwise.plans.updating`, computed in one batch over the full dataset."""

from reelwise.plans.activity_sql import GENRE_TOP_USERS
from reelwise.plans.common_sql import (
    CATALOG_CTE,
    CELLS_CTE,
    LOG_CTE,
    SIMS_CTE,
    TAGS_CTE,
    UTC_TIMESTAMP_EXPR,
)
from reelwise.plans.recommending_sql import RECOMMEND_MOVIES

_DELIVERED_CTE = """delivered AS (
    SELECT * FROM (SELECT *, 0 AS batch_no FROM ratings UNION ALL BY NAME SELECT * FROM rating_updates)
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating))"""

MERGE_RATING_UPDATES = f"""WITH {_DELIVERED_CTE},
winners AS (
    SELECT * FROM delivered
    WINDOW latest_first AS (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, batch_no DESC, rating DESC)
    QUALIFY row_number() OVER latest_first = 1)
SELECT user_id, movie_id, rating, ts, batch_no FROM winners WHERE rating <> 0"""

MERGE_CATALOG_UPDATES = """WITH
initial AS (
    SELECT * FROM movies
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY title NULLS LAST, genres NULLS LAST) = 1),
revised AS (SELECT * FROM movie_updates QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY revision_id DESC) = 1)
SELECT movie_id, title, genres, revision_id,
       if(movie_id IN (SELECT movie_id FROM movies), 'updated', 'inserted') AS status
FROM revised
UNION ALL
SELECT movie_id, title, genres, NULL, 'kept' FROM initial ANTI JOIN revised USING (movie_id)"""

REFRESH_GENRE_TOP_USERS = f"""WITH {_DELIVERED_CTE}, {CATALOG_CTE}, {TAGS_CTE},
snapshots AS (
    SELECT batch_no, lag(batch_no) OVER (ORDER BY batch_no) AS preceding_no
    FROM (SELECT 0 AS batch_no UNION SELECT batch_no FROM rating_updates)),
covered AS (SELECT s.batch_no, user_id, movie_id, rating FROM snapshots s JOIN delivered d ON d.batch_no <= s.batch_no),
overall AS (SELECT batch_no, user_id, count(*) AS total_count, avg(rating) AS total_mean FROM covered GROUP BY ALL),
per_genre AS (
    SELECT batch_no, genre, user_id, count(*) AS genre_count, avg(rating) AS genre_mean
    FROM covered JOIN tags USING (movie_id) GROUP BY ALL),
boards AS (
    SELECT batch_no, genre,
           (row_number() OVER (PARTITION BY batch_no, genre ORDER BY genre_count DESC, user_id))::INT AS rank,
           user_id, genre_count, total_count, genre_mean, total_mean
    FROM per_genre JOIN overall USING (batch_no, user_id) QUALIFY rank <= 5)
SELECT b.*, p.rank AS previous_rank
FROM boards b JOIN snapshots s ON s.batch_no = b.batch_no
LEFT JOIN boards p ON p.batch_no = s.preceding_no AND p.genre = b.genre AND p.user_id = b.user_id"""

_PAIRS_QUERY = "SELECT movie_id AS movie_a, anchor_id AS movie_b, n_common, sim FROM sims WHERE movie_id < anchor_id"

REFRESH_MOVIE_SIMILARITY = f"""WITH {_DELIVERED_CTE},
old_state AS (WITH {LOG_CTE}, {CELLS_CTE}, {SIMS_CTE} {_PAIRS_QUERY}),
new_state AS (WITH log AS (SELECT * FROM delivered), {CELLS_CTE}, {SIMS_CTE} {_PAIRS_QUERY})
SELECT movie_a, movie_b, coalesce(o.n_common, 0) AS old_n_common, o.sim AS old_sim,
       coalesce(n.n_common, 0) AS new_n_common, n.sim AS new_sim
FROM old_state o FULL JOIN new_state n USING (movie_a, movie_b) WHERE o.n_common >= 5 OR n.n_common >= 5"""

STREAM_USER_STATS = f"""WITH {LOG_CTE}
SELECT user_id, count(*) AS total_count, sum(rating) AS total_sum, avg(rating) AS total_mean, max(ts) AS last_ts
FROM log GROUP BY user_id"""

STREAM_RATING_MATRIX = f"WITH {LOG_CTE}, {CELLS_CTE} SELECT * FROM cells"

STREAM_DAILY_GENRE_ACTIVITY = f"""WITH {LOG_CTE}, {CATALOG_CTE}, {TAGS_CTE}
SELECT {UTC_TIMESTAMP_EXPR}::DATE AS day, genre, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM log JOIN tags USING (movie_id) WHERE ts IS NOT NULL GROUP BY ALL"""

STREAM_GENRE_TOP_USERS = GENRE_TOP_USERS

STREAM_TRENDING_MOVIES = f"""WITH {LOG_CTE},
weekly AS (
    SELECT date_trunc('week', {UTC_TIMESTAMP_EXPR})::DATE AS week_start, movie_id, count(*) AS n_ratings
    FROM log WHERE ts IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT w.*, coalesce(b.n_ratings, 0) AS n_before
    FROM weekly w LEFT JOIN weekly b ON b.movie_id = w.movie_id AND b.week_start = w.week_start - 7)
SELECT week_start,
       (row_number() OVER (PARTITION BY week_start ORDER BY n_ratings - n_before DESC, movie_id))::INT AS rank,
       movie_id, n_ratings, n_before
FROM compared WHERE n_ratings > n_before QUALIFY rank <= 10"""

STREAM_PROFILE_RECOMMENDATIONS = RECOMMEND_MOVIES
