"""Reference SQL for :mod:`reelwise.plans.activity`."""

from reelwise.plans.common_sql import (
    CATALOG_CTE,
    GENRE_STATS_CTE,
    LOG_CTE,
    TITLES_CTE,
    UTC_TIMESTAMP_EXPR,
)

_WITH_CLAUSE = f"WITH {LOG_CTE}, {CATALOG_CTE}, {TITLES_CTE}, {GENRE_STATS_CTE}"

MOVIE_GENRES = f"{_WITH_CLAUSE} SELECT * FROM tags"

MOVIE_TITLES = f"{_WITH_CLAUSE} SELECT * FROM titles"

GENRE_RATINGS = f"{_WITH_CLAUSE} SELECT genre, user_id, movie_id, rating FROM log JOIN tags USING (movie_id)"

USER_STATS = f"{_WITH_CLAUSE} SELECT *, user_id || ':' || total_count || ', ' || total_mean AS line FROM totals"

USERS_BY_ACTIVITY = f"""{_WITH_CLAUSE}
SELECT row_number() OVER (ORDER BY total_count DESC, user_id) AS rank, user_id, total_count FROM totals"""

USER_GENRE_STATS = f"{_WITH_CLAUSE} SELECT * FROM in_genre"

GENRE_TOP_USERS = f"{_WITH_CLAUSE} SELECT * FROM leaderboard"

GENRE_TOP_USERS_BY_YEAR = f"""{_WITH_CLAUSE},
dated AS (SELECT *, year({UTC_TIMESTAMP_EXPR})::INT AS year FROM log WHERE ts IS NOT NULL),
overall AS (SELECT year, user_id, count(*) AS total_count, avg(rating) AS total_mean FROM dated GROUP BY ALL),
per_genre AS (
    SELECT year, genre, user_id, count(*) AS genre_count, avg(rating) AS genre_mean
    FROM dated JOIN tags USING (movie_id) GROUP BY ALL)
SELECT year, genre, (row_number() OVER (PARTITION BY year, genre ORDER BY genre_count DESC, user_id))::INT AS rank,
       user_id, genre_count, total_count, genre_mean, total_mean
FROM per_genre JOIN overall USING (year, user_id) QUALIFY rank <= 5"""

GENRE_TOP_MOVIES = f"""{_WITH_CLAUSE},
rated AS (SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM log GROUP BY movie_id)
SELECT genre, (row_number() OVER (PARTITION BY genre ORDER BY n_ratings DESC, movie_id))::INT AS rank,
       movie_id, title, n_ratings, mean_rating
FROM rated JOIN (SELECT DISTINCT * FROM tags) USING (movie_id) JOIN titles USING (movie_id) QUALIFY rank <= 5"""

GENRE_SUMMARY = f"""{_WITH_CLAUSE},
leaders AS (SELECT genre, sum(genre_count) AS n FROM leaderboard GROUP BY genre)
SELECT genre, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT movie_id) FILTER (rating IS NOT NULL) AS n_rated_movies,
       count(rating) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
       max(leaders.n) / count(rating) AS leader_share
FROM tags LEFT JOIN log USING (movie_id) LEFT JOIN leaders USING (genre) GROUP BY genre"""

USER_FAVORITE_GENRES = f"""{_WITH_CLAUSE}
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY genre_count DESC, genre))::INT AS rank,
       genre, genre_count, genre_mean, total_mean, round(genre_mean - total_mean, 9) AS lift
FROM in_genre JOIN totals USING (user_id) QUALIFY rank <= 5"""

GENRE_AUDIENCE_OVERLAP = f"""{_WITH_CLAUSE},
members AS (SELECT genre, user_id, count(*) OVER (PARTITION BY genre) AS n FROM in_genre)
SELECT a.genre AS genre_a, b.genre AS genre_b, a.n AS n_a, b.n AS n_b, count(*) AS n_both,
       count(*) / (a.n + b.n - count(*)) AS jaccard
FROM members a JOIN members b ON a.user_id = b.user_id AND a.genre < b.genre GROUP BY a.genre, b.genre, a.n, b.n"""

MOVIE_STATS = f"""{_WITH_CLAUSE}
SELECT movie_id, min(title) AS title, count(rating) AS n_ratings, count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating, median(rating) AS median_rating, round(stddev_pop(rating), 9) AS stddev_rating
FROM titles FULL JOIN log USING (movie_id) GROUP BY movie_id"""

RATER_RETENTION = f"""WITH {LOG_CTE},
dated AS (SELECT user_id, date_trunc('month', {UTC_TIMESTAMP_EXPR}) AS month FROM log WHERE user_id >= 1 AND ts IS NOT NULL),
cohorts AS (SELECT user_id, min(month) AS first_month FROM dated GROUP BY user_id),
sizes AS (SELECT first_month, count(*) AS cohort_size FROM cohorts GROUP BY first_month)
SELECT strftime(first_month, '%Y-%m') AS cohort, date_diff('month', first_month, month)::INT AS month_no, cohort_size,
       count(DISTINCT user_id) AS n_active, count(*) AS n_ratings, count(DISTINCT user_id) / cohort_size AS retention
FROM dated JOIN cohorts USING (user_id) JOIN sizes USING (first_month) GROUP BY first_month, month, cohort_size"""
