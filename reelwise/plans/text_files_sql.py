"""SQL equivalents of the plans in :mod:`reelwise.plans.text_files`, reading the line tables directly."""

from reelwise.plans.common_sql import CELLS_CTE, GENRE_STATS_CTE, PREDICTIONS_CTE


def _parse_integer_sql(field: str) -> str:
    return f"if(regexp_full_match({field}, '[+-]?[0-9]+'), try_cast({field} AS BIGINT), NULL)"


def _parse_lines_sql(table: str) -> str:
    decimal_pattern = "' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *'"
    return f"""SELECT *, coalesce(user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating), false) AS is_valid
    FROM (SELECT file_name, line_no, len(f) AS n_fields,
                 {_parse_integer_sql('f[1]')} AS user_id, {_parse_integer_sql('f[2]')} AS movie_id,
                 if(regexp_full_match(f[3], {decimal_pattern}), try_cast(f[3] AS DOUBLE), NULL) AS rating,
                 {_parse_integer_sql('f[4]')} AS ts
          FROM (SELECT *, string_split(raw_line, ',') AS f FROM {table}))"""


RATING_FIELDS_CTE = f"rating_fields AS ({_parse_lines_sql('rating_lines')})"

_CATALOG_LINE_PATTERN = '^([^,]*),([^,"]*|"(?:[^"]|"")*")(?:,([^,"]*))?$'

_WITH_CLAUSE = f"""WITH {RATING_FIELDS_CTE},
log AS (SELECT file_name, user_id, movie_id, rating, ts FROM rating_fields WHERE is_valid),
catalog AS (
    SELECT line_no, {_parse_integer_sql('f.id')} AS movie_id,
           nullif(if(starts_with(f.title, '"'), replace(f.title[2:-2], '""', '"'), f.title), '') AS title,
           nullif(f.genres, '') AS genres
    FROM (SELECT line_no, regexp_extract(raw_line, '{_CATALOG_LINE_PATTERN}', ['id', 'title', 'genres']) AS f FROM movie_lines)
    WHERE movie_id IS NOT NULL),
slots AS (
    SELECT file_name AS profile_id, (row_number() OVER so_far - 1)::INT AS pos, movie_id, rating
    FROM ({_parse_lines_sql('profile_lines')})
    WINDOW so_far AS (PARTITION BY file_name ORDER BY line_no) QUALIFY bool_and(is_valid) OVER so_far),
seen AS (SELECT profile_id, movie_id FROM slots)"""

LOAD_RATINGS = f"{_WITH_CLAUSE} SELECT * FROM log"

LOAD_CATALOG = f"{_WITH_CLAUSE} SELECT * FROM catalog"

LOAD_PROFILES = (
    f"{_WITH_CLAUSE} SELECT profile_id AS file_name, pos, movie_id, rating FROM slots"
)

GENRE_REPORT_JOB = f"""{_WITH_CLAUSE}, {GENRE_STATS_CTE}
SELECT genre, '(' || genre || ',['
              || string_agg(concat_ws('::', user_id, genre_count, total_count, genre_mean, total_mean), ', '
                            ORDER BY rank)
              || '])' AS line
FROM leaderboard GROUP BY genre"""

_WITH_LISTS = f"""{_WITH_CLAUSE}, {CELLS_CTE}, {PREDICTIONS_CTE},
titles AS (SELECT movie_id, arg_min(title, line_no) AS title FROM catalog WHERE title IS NOT NULL GROUP BY movie_id),
report AS (
    SELECT profile_id AS file_name, rank, movie_id, prediction,
           coalesce((rank - 1) || '. ->' || movie_id || '<-' || title || '''s predicted rating is: '
                    || regexp_replace(printf('%.6f', prediction), '0{{1,5}}$', ''),
                    'not found:' || movie_id) AS line
    FROM lists LEFT JOIN titles USING (movie_id))"""

RECOMMENDATION_REPORT_JOB = f"{_WITH_LISTS} SELECT * FROM report"

RECOMMENDATION_CONSOLE_JOB = f"""{_WITH_LISTS},
printed AS (
    SELECT DISTINCT profile_id AS file_name, -5 AS place,
           (SELECT 'The user matrix has ' || count(DISTINCT movie_id) || ' rows and '
                   || coalesce(max(user_id) + 1, 0) || ' columns' FROM cells) AS line
    FROM slots
    UNION ALL
    SELECT profile_id, -4, '[' || string_agg(movie_id, ', ' ORDER BY pos) || ']' FROM slots GROUP BY profile_id
    UNION ALL
    SELECT profile_id, -3, 'SIM_MATRIX. Rows: ' || (max(movie_id) + 1) || ' Columns: ' || (max(anchor_id) + 1)
    FROM anchors JOIN candidates USING (profile_id) GROUP BY profile_id
    UNION ALL
    SELECT profile_id, -2,
           '78499: (' || (max(anchor_id) + 1) || ',[' || string_agg(anchor_id, ',' ORDER BY anchor_id) || '],['
           || string_agg(regexp_replace(printf('%.9f', coalesce(sim, -2)), '0{{1,8}}$', ''), ',' ORDER BY anchor_id)
           || '])'
    FROM anchors JOIN candidates USING (profile_id) LEFT JOIN sims USING (movie_id, anchor_id)
    WHERE movie_id = 78499 GROUP BY profile_id
    UNION ALL
    SELECT profile_id, -1, 'My ratings: [' || string_agg(rating, ', ' ORDER BY pos) || ']'
    FROM slots GROUP BY profile_id
    UNION ALL
    SELECT file_name, rank, line FROM report)
SELECT file_name, (row_number() OVER (PARTITION BY file_name ORDER BY place))::INT AS line_no, line FROM printed"""

STREAM_RATING_INGEST = (
    f"{_WITH_CLAUSE} SELECT DISTINCT user_id, movie_id, rating, ts FROM log"
)
