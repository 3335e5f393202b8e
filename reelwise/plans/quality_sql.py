"""Reference SQL for the exact queries in :mod:`reelwise.plans.quality`."""

from reelwise.plans.common_sql import CATALOG_CTE, LOG_CTE, TAGS_CTE, UTC_TIMESTAMP_EXPR
from reelwise.plans.text_files_sql import RATING_FIELDS_CTE

CHECK_RATING_FILES = f"""WITH {RATING_FIELDS_CTE},
classed AS (
    SELECT *, CASE WHEN n_fields < 3 THEN 'short' WHEN user_id IS NULL OR movie_id IS NULL THEN 'id'
                   WHEN NOT is_valid THEN 'rating' END AS fault
    FROM rating_fields)
SELECT file_name, count(*) AS n_lines, count(*) FILTER (is_valid) AS n_valid,
       count(*) FILTER (fault = 'short') AS n_short,
       count(*) FILTER (fault = 'id') AS n_bad_id, count(*) FILTER (fault = 'rating') AS n_bad_rating,
       min(line_no) FILTER (NOT is_valid) AS first_bad_line, bool_and(is_valid) AS accepted
FROM classed GROUP BY file_name"""

RATING_LOG_AUDIT = f"""WITH {LOG_CTE},
pairs AS (SELECT user_id, movie_id, count(*) AS n, count(DISTINCT rating) AS n_values FROM log GROUP BY ALL),
marked AS (
    SELECT *, coalesce(n IS NOT NULL AND isfinite(rating), false) AS usable,
           movie_id IN (SELECT movie_id FROM movies) AS in_catalog
    FROM ratings LEFT JOIN pairs USING (user_id, movie_id))
SELECT coalesce(strftime({UTC_TIMESTAMP_EXPR}, '%Y-%m'), 'unknown') AS month, count(*) AS n_rows,
       count(*) FILTER (NOT usable) AS n_unusable,
       count(*) FILTER (usable AND rating = 0) AS n_zero,
       count(*) FILTER (usable AND rating NOT IN (0, 0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)) AS n_off_scale,
       count(*) FILTER (usable AND user_id = 0) AS n_guest,
       count(*) FILTER (usable AND NOT in_catalog) AS n_uncatalogued,
       count(*) FILTER (usable AND n > 1) AS n_repeated,
       count(*) FILTER (usable AND n_values > 1) AS n_conflicting
FROM marked GROUP BY 1"""

CATALOG_GAPS = f"""WITH {LOG_CTE}, {CATALOG_CTE}, {TAGS_CTE}
SELECT movie_id, if(movie_id IN (SELECT movie_id FROM movies), 'no_genres', 'not_in_catalog') AS reason,
       count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, max(ts) AS last_ts
FROM log ANTI JOIN tags USING (movie_id) GROUP BY movie_id"""
