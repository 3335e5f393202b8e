"""SQL equivalents of the plans in :mod:`reelwise.plans.recommending`."""

from reelwise.plans.common_sql import (
    CATALOG_CTE,
    CELLS_CTE,
    GENRE_STATS_CTE,
    LINKS_CTE,
    LOG_CTE,
    PREDICTIONS_CTE,
    SLOTS_CTE,
    TITLES_CTE,
)

_WITH_CLAUSE = f"""WITH {LOG_CTE}, {TITLES_CTE}, {SLOTS_CTE}, {CELLS_CTE}, {PREDICTIONS_CTE},
entries AS (
    SELECT profile_id, anchor_id, movie_id, coalesce(sim, -2) AS sim
    FROM anchors JOIN candidates USING (profile_id) LEFT JOIN sims USING (movie_id, anchor_id))"""

RECOMMEND_MOVIES = f"""{_WITH_CLAUSE}
SELECT profile_id, rank, movie_id, title, prediction FROM lists LEFT JOIN titles USING (movie_id)"""

PROFILE_ARRAYS = f"""WITH {SLOTS_CTE}
SELECT profile_id, list(movie_id ORDER BY pos) AS movie_ids, list(rating ORDER BY pos) AS ratings,
       '[' || string_agg(movie_id, ', ' ORDER BY pos) || ']' AS movies_line,
       '[' || string_agg(rating, ', ' ORDER BY pos) || ']' AS ratings_line
FROM slots GROUP BY profile_id"""

PROFILE_MOVIE_RATINGS = f"{_WITH_CLAUSE} SELECT movie_id, user_id, rating FROM cells SEMI JOIN slots USING (movie_id)"

CANDIDATE_MOVIES = f"{_WITH_CLAUSE} SELECT * FROM candidates"

CANDIDATE_PAIRS = f"""{_WITH_CLAUSE}
SELECT profile_id, c.movie_id, pos, s.movie_id AS anchor_id
FROM candidates c JOIN slots s USING (profile_id) WHERE s.movie_id IN (SELECT movie_id FROM rated)"""

PROFILE_SIMILARITY = f"{_WITH_CLAUSE} SELECT profile_id, movie_id, pos, anchor_id, n_common, sim FROM slot_sims"

CO_RATINGS = f"""{_WITH_CLAUSE},
pairs AS (SELECT DISTINCT movie_id, anchor_id FROM slot_sims)
SELECT x.movie_id, anchor_id, x.user_id, x.deviation, y.deviation AS anchor_deviation
FROM pairs JOIN deviations x USING (movie_id) JOIN deviations y ON y.movie_id = anchor_id AND y.user_id = x.user_id"""

SIMILARITY_LOOKUP = f"{_WITH_CLAUSE} SELECT profile_id, anchor_id, sim FROM entries WHERE movie_id = 78499"

SIMILARITY_VECTORS = f"""{_WITH_CLAUSE}
SELECT profile_id, movie_id, list(anchor_id ORDER BY anchor_id) AS anchor_ids, list(sim ORDER BY anchor_id) AS sims
FROM entries GROUP BY ALL"""

SIMILARITY_MATRIX_SHAPE = f"""{_WITH_CLAUSE}
SELECT profile_id, count(DISTINCT movie_id) AS n_rows, count(DISTINCT anchor_id) AS n_anchors,
       max(movie_id) + 1 AS row_extent, max(anchor_id) + 1 AS col_extent
FROM anchors JOIN candidates USING (profile_id) GROUP BY profile_id"""

UNION_SIMILARITY_SLICES = f"{_WITH_CLAUSE} SELECT * FROM entries"

NEAREST_NEIGHBORS = f"{_WITH_CLAUSE} SELECT profile_id, movie_id, rank, pos, anchor_id, sim, rating FROM neighbors"

RANKED_PREDICTIONS = (
    f"{_WITH_CLAUSE} SELECT profile_id, movie_id, rank, prediction FROM ranked"
)

MISSING_TITLES = f"""{_WITH_CLAUSE}
SELECT profile_id, rank, movie_id, movie_id IN (SELECT movie_id FROM movies) AS in_catalog
FROM lists LEFT JOIN titles USING (movie_id) WHERE title IS NULL"""

RECOMMEND_BY_GENRE = f"""{_WITH_CLAUSE}, {CATALOG_CTE}, {GENRE_STATS_CTE}
SELECT * FROM (
    SELECT profile_id, genre,
           (row_number() OVER (PARTITION BY profile_id, genre ORDER BY prediction DESC, movie_id))::INT AS rank,
           movie_id, prediction
    FROM predictions JOIN (SELECT DISTINCT * FROM tags) USING (movie_id))
WHERE rank <= 5"""

RECOMMEND_WITH_FALLBACK = f"""{_WITH_CLAUSE},
offers AS (
    SELECT profile_id, unnest((SELECT list(movie_id) FROM rated)) AS movie_id
    FROM (SELECT DISTINCT profile_id FROM profile_ratings)
    EXCEPT SELECT * FROM seen),
sourced AS (
    SELECT *, if(prediction IS NULL, 'popular', 'personal') AS source, if(prediction IS NULL, n_raters, 0) AS fame
    FROM offers JOIN rated USING (movie_id)
    LEFT JOIN (SELECT * FROM predictions WHERE prediction > 0) USING (profile_id, movie_id))
SELECT profile_id,
       (row_number() OVER (PARTITION BY profile_id ORDER BY source, prediction DESC, fame DESC, movie_id))::INT AS rank,
       movie_id, source, prediction
FROM sourced QUALIFY rank <= 50"""

RECOMMEND_FOR_GENRE_LEADERS = f"""WITH {LOG_CTE}, {CATALOG_CTE}, {GENRE_STATS_CTE}, {CELLS_CTE},
seen AS (SELECT user_id AS profile_id, movie_id, rating FROM cells SEMI JOIN leaderboard USING (user_id)),
slots AS (
    SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY rating DESC, movie_id) AS pos
    FROM seen WHERE rating <> 0 QUALIFY pos <= 15),
{PREDICTIONS_CTE}
SELECT profile_id AS user_id, rank, movie_id, prediction FROM lists"""

EXPLAIN_RECOMMENDATIONS = f"""{_WITH_CLAUSE},
reasons AS (
    SELECT profile_id, movie_id, anchor_id, sim, rating, n_common,
           count(*) OVER (PARTITION BY profile_id, movie_id) AS n
    FROM neighbors
    QUALIFY row_number() OVER (PARTITION BY profile_id, movie_id ORDER BY round(sim * rating, 9) DESC, pos) = 1)
SELECT profile_id, rank, lists.movie_id, coalesce(n, 0)::INT AS n_neighbors, anchor_id AS reason_id,
       title AS reason_title, sim AS reason_sim, rating AS reason_rating, n_common AS reason_common
FROM lists LEFT JOIN reasons USING (profile_id, movie_id) LEFT JOIN titles ON anchor_id = titles.movie_id"""

RECOMMENDATION_EXPOSURE = f"""{_WITH_CLAUSE}
SELECT movie_id, n_raters, count(rank) AS n_lists, min(rank) AS best_rank, avg(rank) AS mean_rank
FROM rated LEFT JOIN lists USING (movie_id) GROUP BY ALL"""

_USER_LISTS_CTE = f"""{LINKS_CTE},
offers AS (
    SELECT user_id, similar_id AS movie_id, count(*) AS n_sources,
           round(sum(weight * rating) / sum(weight), 6) + 0 AS prediction
    FROM deviations JOIN links USING (movie_id) GROUP BY user_id, similar_id),
user_lists AS (
    SELECT user_id,
           (row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, n_sources DESC, movie_id))::INT AS rank,
           movie_id, n_sources, prediction
    FROM offers ANTI JOIN cells USING (user_id, movie_id) QUALIFY rank <= 50)"""

RECOMMEND_ALL_USERS = (
    f"WITH {LOG_CTE}, {CELLS_CTE}, {_USER_LISTS_CTE} SELECT * FROM user_lists"
)

PROFILE_WALK_RECOMMENDATIONS = f"""WITH RECURSIVE {LOG_CTE}, {SLOTS_CTE}, {CELLS_CTE}, {LINKS_CTE},
moves AS MATERIALIZED (
    SELECT movie_id, similar_id, weight / sum(weight) OVER (PARTITION BY movie_id) AS share FROM links),
favorites AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY profile_id) AS score
    FROM (SELECT DISTINCT profile_id, movie_id FROM slots WHERE rating >= 4)),
walk AS (
    SELECT 0 AS step, * FROM favorites
    UNION ALL
    SELECT step + 1, profile_id, movie_id, sum(score) FROM (
        SELECT step, profile_id, similar_id AS movie_id, 0.85 * score * share AS score
        FROM walk JOIN moves USING (movie_id)
        UNION ALL
        SELECT step, profile_id, movie_id, 0.15 * favorites.score FROM walk JOIN favorites USING (profile_id, movie_id))
    WHERE step < 10 GROUP BY ALL),
reached AS (
    SELECT profile_id, movie_id, round(score, 9) AS score
    FROM walk ANTI JOIN profile_ratings USING (profile_id, movie_id) WHERE step = 10)
SELECT profile_id, (row_number() OVER (PARTITION BY profile_id ORDER BY score DESC, movie_id))::INT AS rank,
       movie_id, score
FROM reached WHERE score > 0 QUALIFY rank <= 50"""

_WITH_HOLDOUT = f"""WITH {LOG_CTE},
split AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) >= 5
              AND row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, movie_id DESC) = 1 AS is_held
    FROM (SELECT user_id, movie_id, max(rating) AS rating, max(ts) AS ts FROM log GROUP BY ALL)
    WHERE user_id >= 1 AND rating <> 0),
held AS (SELECT user_id, movie_id, rating AS actual FROM split WHERE is_held),
cells AS (SELECT user_id, movie_id, rating FROM split WHERE NOT is_held),
{_USER_LISTS_CTE},
nearest AS (
    SELECT h.user_id, sim, rating, row_number() OVER (PARTITION BY h.user_id ORDER BY sim DESC, anchor_id) AS place
    FROM held h JOIN cells c USING (user_id) JOIN sims s ON s.movie_id = h.movie_id AND s.anchor_id = c.movie_id
    WHERE sim IS NOT NULL),
guesses AS (
    SELECT k, h.user_id, movie_id, actual, count(sim)::INT AS n_neighbors, sum(abs(sim)) > 0 AS has_weight,
           round(coalesce(sum(sim * rating) / nullif(sum(abs(sim)), 0), 0), 6) + 0 AS prediction
    FROM (SELECT *, unnest([1, 5, 10, 15, 50]) AS k FROM held) h
    LEFT JOIN nearest n ON n.user_id = h.user_id AND place <= k GROUP BY ALL)"""

HOLDOUT_PREDICTION_ERROR = f"""{_WITH_HOLDOUT}
SELECT user_id, movie_id, actual, n_neighbors, prediction FROM guesses WHERE k = 10"""

NEIGHBOR_COUNT_SWEEP = f"""{_WITH_HOLDOUT}
SELECT k, count(user_id) AS n_held, count(*) FILTER (has_weight) AS n_scored,
       avg(abs(prediction - actual)) FILTER (has_weight) AS mae,
       sqrt(avg((prediction - actual) ** 2) FILTER (has_weight)) AS rmse
FROM (SELECT unnest([1, 5, 10, 15, 50]) AS k) LEFT JOIN guesses USING (k) GROUP BY k"""

HOLDOUT_HIT_RATE = f"""{_WITH_HOLDOUT},
found AS (SELECT rank FROM held JOIN user_lists USING (user_id, movie_id)),
sums AS (
    SELECT cutoff, (SELECT count(*) FROM held) AS n_users, count(rank) AS hits,
           coalesce(sum(1 / rank), 0) AS reciprocal, coalesce(sum(1 / log2(rank + 1)), 0) AS gain
    FROM (SELECT unnest([1, 5, 10, 50]) AS cutoff) LEFT JOIN found ON rank <= cutoff GROUP BY cutoff)
SELECT cutoff, n_users, hits, hits / nullif(n_users, 0) AS hit_rate, reciprocal / nullif(n_users, 0) AS mrr,
       gain / nullif(n_users, 0) AS ndcg
FROM sums"""

RECOMMEND_FROM_SIMILAR_USERS = f"""WITH {LOG_CTE}, {TITLES_CTE}, {SLOTS_CTE}, {CELLS_CTE},
theirs AS (
    SELECT user_id, movie_id, rating - avg(rating) OVER (PARTITION BY user_id) AS y
    FROM cells WHERE user_id >= 1 AND rating <> 0),
own AS (
    SELECT profile_id, movie_id, avg(stars) OVER (PARTITION BY profile_id) AS mean,
           stars - avg(stars) OVER (PARTITION BY profile_id) AS x
    FROM (SELECT profile_id, movie_id, max(rating) AS stars FROM slots GROUP BY ALL) WHERE stars <> 0),
weights AS (
    SELECT profile_id, user_id, mean,
           round(sum(x * y) / nullif(sqrt(sum(x * x) * sum(y * y)), 0) * count(*) / (count(*) + 50), 9) AS weight
    FROM own JOIN theirs USING (movie_id) GROUP BY ALL),
peers AS (
    SELECT * FROM weights WHERE weight > 0
    QUALIFY row_number() OVER (PARTITION BY profile_id ORDER BY weight DESC, user_id) <= 50),
offers AS (
    SELECT profile_id, movie_id, count(*)::INT AS n_neighbors,
           round(mean + sum(weight * y) / sum(weight), 6) + 0 AS prediction
    FROM peers JOIN theirs USING (user_id) GROUP BY profile_id, movie_id, mean HAVING count(*) >= 2)
SELECT profile_id, (row_number() OVER (PARTITION BY profile_id ORDER BY prediction DESC, movie_id))::INT AS rank,
       movie_id, title, n_neighbors, prediction
FROM offers ANTI JOIN profile_ratings USING (profile_id, movie_id) LEFT JOIN titles USING (movie_id)
QUALIFY rank <= 50"""
