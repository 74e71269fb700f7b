"""Reference SQL queries for the exploratory analysis jobs."""

from starmill.plans.common_sql import (
    DATE_OF_TS,
    TITLED_RATINGS,
    VALID_RATINGS,
    histogram,
    top_twenty,
)

_ENRICHED = "ratings LEFT JOIN movies USING (item_id)"

RATINGS_QUALITY_REPORT = f"""
WITH counts AS (
    SELECT count(*) AS total,
           count(*) - count(rating) AS null_rating,
           count(*) - count(ts) AS null_ts,
           count(*) FILTER (rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)) AS off_scale,
           count(*) - count(movies.item_id) AS unlisted_item,
           count(*) - count(title) AS null_title,
           count(*) - count(DISTINCT (user_id, ratings.item_id, rating, ts)) AS repeated_row,
           count(*) - count(DISTINCT (user_id, ratings.item_id)) AS repeated_pair
    FROM {_ENRICHED}
)
UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE n_rows
"""

_RATING_TYPES = {
    "user_id": "bigint",
    "item_id": "bigint",
    "rating": "double",
    "ts": "bigint",
}
_MOVIE_TYPES = {"item_id": "bigint", "title": "string", "genres": "string"}
_TYPES = {
    "ratings": _RATING_TYPES,
    "movies": _MOVIE_TYPES,
    "enriched": _RATING_TYPES | _MOVIE_TYPES,
}

TABLE_PROFILE = f"WITH enriched AS (SELECT * FROM {_ENRICHED})" + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS column_no,
           '{data_type}' AS data_type, count(*) AS n_rows, count(*) - count({column}) AS n_null
    FROM {table}"""
    for table, types in _TYPES.items()
    for position, (column, data_type) in enumerate(types.items(), start=1)
)


def _head_and_tail_ctes(table: str, order_by: str) -> str:
    return f"""
numbered AS (
    SELECT *, row_number() OVER (ORDER BY {order_by}) AS k, count(*) OVER () AS n FROM {table}
),
ends AS (
    SELECT 'head' AS side, k::INTEGER AS place, * EXCLUDE (k, n) FROM numbered WHERE k <= 6
    UNION ALL
    SELECT 'tail', (n + 1 - k)::INTEGER, * EXCLUDE (k, n) FROM numbered WHERE k > n - 6
)"""


HEAD_TAIL_RATINGS = f"""
WITH {_head_and_tail_ctes("ratings", "user_id, item_id, ts NULLS LAST, rating NULLS LAST")}
SELECT ends.*, title, genres FROM ends LEFT JOIN movies USING (item_id)
"""

HEAD_TAIL_MOVIES = f"WITH {_head_and_tail_ctes('movies', 'item_id')} SELECT * FROM ends"

SORT_RATINGS_BY_VALUE = """
SELECT row_number() OVER (ORDER BY rating NULLS LAST, item_id, user_id, ts NULLS LAST) AS row_no, *
FROM ratings
"""

TOP_TITLES = top_twenty("title", _ENRICHED)

TOP_GENRES = top_twenty("genres", _ENRICHED)

APPROX_FREQUENT_TITLES = f"""
SELECT title, count(*) AS n_estimate, (SELECT count(*) FROM ratings) AS n_total
FROM {_ENRICHED} GROUP BY title HAVING count(*) * 200 >= (SELECT count(*) FROM ratings)
"""

DISTINCT_GENRES = f"SELECT DISTINCT genres FROM {_ENRICHED}"

RATED_ITEM_TITLES = (
    f"SELECT DISTINCT item_id, title FROM {_ENRICHED} WHERE title IS NOT NULL"
)


def _outlier_fences_cte(rows: str, keys: str) -> str:
    return f"""
fenced AS (
    SELECT *,
           quantile_cont(rating, 0.25) OVER box AS q1,
           quantile_cont(rating, 0.5) OVER box AS median,
           quantile_cont(rating, 0.75) OVER box AS q3,
           greatest(q1 - rating, rating - q3) > 1.5 * (q3 - q1) + 1e-9 AS outlier
    FROM {rows} WINDOW box AS (PARTITION BY {keys})
)"""


_BOX = """count(*) AS n, q1, median, q3,
       min(rating) FILTER (NOT outlier) AS whisker_low,
       max(rating) FILTER (NOT outlier) AS whisker_high,
       count(*) FILTER (outlier) AS n_outliers"""

_TOP_TITLE_ROWS = f"""{TITLED_RATINGS},
leaders AS (
    SELECT title, median(rating) AS middle FROM titled GROUP BY title
    QUALIFY rank() OVER (ORDER BY count(*) DESC) <= 20
),
levels AS (
    SELECT title, (row_number() OVER (ORDER BY round(middle, 9), title))::INTEGER AS level
    FROM leaders
),
chosen AS (SELECT t.*, level FROM titled t JOIN levels l ON t.title IS NOT DISTINCT FROM l.title),
{_outlier_fences_cte("chosen", "title, genres")}"""

TOP_TITLE_BOXPLOTS = f"""
WITH {_TOP_TITLE_ROWS} SELECT title, genres, {_BOX}, level FROM fenced GROUP BY ALL
"""

TOP_TITLE_OUTLIERS = f"""
WITH {_TOP_TITLE_ROWS}
SELECT title, genres, rating, count(*) AS n FROM fenced WHERE outlier GROUP BY ALL
"""

FIRST_TITLE_BOXPLOTS = f"""
WITH {TITLED_RATINGS},
places AS (
    SELECT title, (row_number() OVER (ORDER BY count(*) DESC, title NULLS LAST))::INTEGER AS place
    FROM titled GROUP BY title QUALIFY place <= 10
),
{_outlier_fences_cte("titled JOIN places USING (title)", "title, genres")}
SELECT title, genres, place, {_BOX} FROM fenced GROUP BY ALL
"""

ITEM_RATING_BOXPLOTS = f"""
WITH {VALID_RATINGS}, {_outlier_fences_cte("used", "item_id")} SELECT item_id, {_BOX} FROM fenced GROUP BY ALL
"""

TITLE_LEVELS_BY_MEDIAN = f"""
WITH {TITLED_RATINGS},
titles AS (
    SELECT title, count(*) AS n, median(rating) AS median, avg(rating) AS mean_rating
    FROM titled GROUP BY title
)
SELECT *,
       row_number() OVER (ORDER BY round(median, 9), title NULLS LAST) AS median_level,
       row_number() OVER (ORDER BY round(mean_rating, 9), title NULLS LAST) AS mean_level
FROM titles
"""

RATING_PREVALENCE = f"""
WITH {VALID_RATINGS}
SELECT rating, count(*) AS n, count(*) / (SELECT count(*) FROM used) AS share
FROM used GROUP BY rating
"""

_MATRIX = (
    f"{VALID_RATINGS}, matrix AS ("
    + " UNION ALL ".join(
        f"""
    SELECT {i} AS i, {j} AS j, '{a}' AS col_a, '{b}' AS col_b,
           CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS corr
    FROM used"""
        for i, a in enumerate(_RATING_TYPES)
        for j, b in enumerate(_RATING_TYPES)
    )
    + ")"
)

CORRELATION_MATRIX = f"WITH {_MATRIX} SELECT col_a, col_b, corr FROM matrix"

CORRELATION_CLASSES = f"""
WITH {_MATRIX},
again AS (
    SELECT a.col_b AS col_a, b.col_b AS col_b,
           CASE WHEN count(a.corr + b.corr) = 4 AND isfinite(corr(a.corr, b.corr))
                THEN corr(a.corr, b.corr) END AS corr
    FROM matrix a JOIN matrix b ON a.i = b.i AND a.j < b.j GROUP BY ALL
)
SELECT *,
       CASE WHEN corr IS NOT NULL
            THEN least(6, greatest(1, ceil((corr + 1) * 3)))::INTEGER END AS corr_class
FROM again
"""

USER_RATING_PARAMS = f"""
WITH {VALID_RATINGS}
SELECT user_id, count(*) AS n, avg(rating) AS mean_rating, stddev_samp(rating) AS sd
FROM used GROUP BY user_id
"""

GENRE_MEAN_INTERVALS = f"""
WITH {TITLED_RATINGS},
means AS (
    SELECT genres, count(*) AS n, avg(rating) AS mean_rating, stddev_samp(rating) / sqrt(n) AS se
    FROM titled GROUP BY genres HAVING n >= 1000
)
SELECT *, mean_rating - 2 * se AS low, mean_rating + 2 * se AS high,
       (row_number() OVER (ORDER BY round(mean_rating, 9), genres NULLS LAST))::INTEGER AS level
FROM means
"""

USER_MEAN_HISTOGRAM = histogram(
    VALID_RATINGS, "SELECT avg(rating) AS x FROM used GROUP BY user_id", 100
)

ACTIVE_USER_MEAN_HISTOGRAM = histogram(
    VALID_RATINGS,
    "SELECT avg(rating) AS x FROM used GROUP BY user_id HAVING count(*) >= 100",
    100,
)

GENRE_MEAN_HISTOGRAM = histogram(
    TITLED_RATINGS, "SELECT avg(rating) AS x FROM titled GROUP BY genres", 100
)

DAILY_MEAN_HISTOGRAM = histogram(
    VALID_RATINGS, f"SELECT avg(rating) AS x FROM used GROUP BY {DATE_OF_TS}", 100
)
