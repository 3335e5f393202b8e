"""CTEs shared by the reference SQL queries. They favor readability over performance."""

# Base CTEs that the others build on. The text file queries define them differently.
LOG_CTE = """log AS (
    SELECT user_id, movie_id, rating, ts FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating))"""

CATALOG_CTE = "catalog AS (SELECT * FROM movies)"

SLOTS_CTE = """slots AS (
    SELECT profile_id, pos, movie_id, rating FROM profile_ratings WHERE movie_id IS NOT NULL AND isfinite(rating)),
seen AS (SELECT profile_id, movie_id FROM slots)"""

TAGS_CTE = """tags AS (
    SELECT movie_id, unnest(string_split(rtrim(genres, '|'), '|')) AS genre
    FROM catalog WHERE rtrim(genres, '|') <> '')"""

TITLES_CTE = (
    "titles AS (SELECT movie_id, min(title) AS title FROM movies GROUP BY movie_id)"
)

GENRE_STATS_CTE = f"""{TAGS_CTE},
totals AS (
    SELECT user_id, count(*) AS total_count, sum(rating) AS total_sum, sum(rating) / count(*) AS total_mean
    FROM log GROUP BY user_id),
in_genre AS (
    SELECT genre, user_id, count(*) AS genre_count, sum(rating) AS genre_sum, sum(rating) / count(*) AS genre_mean
    FROM log JOIN tags USING (movie_id) GROUP BY genre, user_id),
leaderboard AS (
    SELECT genre, (row_number() OVER (PARTITION BY genre ORDER BY genre_count DESC, user_id))::INT AS rank,
           user_id, genre_count, total_count, genre_mean, total_mean
    FROM in_genre JOIN totals USING (user_id) QUALIFY rank <= 5)"""

CELLS_CTE = """cells AS (
    SELECT movie_id, user_id, max(rating) AS rating, count(*) AS n_rows, max(ts) AS last_ts FROM log GROUP BY ALL)"""

DEVIATIONS_CTE = """rated AS (SELECT movie_id, count(*) FILTER (rating <> 0) AS n_raters FROM cells GROUP BY movie_id),
means AS (SELECT user_id, sum(rating) / count(*) AS user_mean FROM cells WHERE rating <> 0 GROUP BY user_id),
deviations AS (
    SELECT movie_id, user_id, rating, user_mean, rating - user_mean AS deviation
    FROM cells JOIN means USING (user_id) WHERE rating <> 0 AND user_id >= 1 AND user_mean > 0)"""

SIMS_CTE = f"""{DEVIATIONS_CTE},
sims AS (
    SELECT x.movie_id, y.movie_id AS anchor_id, count(*) AS n_common,
           round(sum(x.deviation * y.deviation)
                 / nullif(sqrt(sum(x.deviation * x.deviation) * sum(y.deviation * y.deviation)), 0), 9) + 0 AS sim
    FROM deviations x JOIN deviations y ON x.user_id = y.user_id AND x.movie_id <> y.movie_id GROUP BY ALL)"""

CANDIDATES_CTE = """candidates AS (
    SELECT profile_id, unnest((SELECT list(movie_id) FROM rated)) AS movie_id
    FROM (SELECT DISTINCT profile_id FROM slots)
    EXCEPT SELECT profile_id, movie_id FROM seen),
anchors AS (SELECT DISTINCT profile_id, movie_id AS anchor_id FROM slots SEMI JOIN rated USING (movie_id))"""

PREDICTIONS_CTE = f"""{SIMS_CTE}, {CANDIDATES_CTE},
slot_sims AS (
    SELECT s.profile_id, m.movie_id, s.pos, m.anchor_id, n_common, sim, s.rating
    FROM slots s JOIN sims m ON s.movie_id = m.anchor_id
    SEMI JOIN candidates c ON c.profile_id = s.profile_id AND c.movie_id = m.movie_id),
neighbors AS (
    SELECT *, (row_number() OVER (PARTITION BY profile_id, movie_id ORDER BY sim DESC, pos))::INT AS rank
    FROM slot_sims WHERE sim IS NOT NULL QUALIFY rank <= 10),
predictions AS (
    SELECT profile_id, movie_id, round(coalesce(sum(sim * rating) / nullif(sum(abs(sim)), 0), 0), 6) + 0 AS prediction
    FROM candidates LEFT JOIN neighbors USING (profile_id, movie_id) GROUP BY ALL),
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY profile_id ORDER BY prediction DESC, movie_id))::INT AS rank
    FROM predictions),
lists AS (SELECT * FROM ranked WHERE rank <= 50)"""

LINKS_CTE = f"""{SIMS_CTE},
links AS (
    SELECT *, (row_number() OVER (PARTITION BY movie_id ORDER BY weight DESC, similar_id))::INT AS rank
    FROM (SELECT movie_id, anchor_id AS similar_id, n_common, sim, sim * n_common / (n_common + 50) AS weight FROM sims)
    WHERE weight > 0 QUALIFY rank <= 10)"""

UTC_TIMESTAMP_EXPR = "make_timestamp(ts * 1000000)"
