"""Reference SQL queries for the segment jobs."""

from starmill.plans.common_sql import TITLED_RATINGS

SHELVE_RATINGS = f"""
WITH {TITLED_RATINGS},
films AS (SELECT item_id, title, genres, count(*) AS n FROM titled GROUP BY ALL),
lined_up AS (
    SELECT *, sum(n) OVER (ORDER BY genres NULLS FIRST, title NULLS FIRST, item_id) AS so_far,
           (sum(n) OVER () + 63) // 64 AS capacity
    FROM films
)
SELECT item_id, title, genres, n, ((so_far - n) // capacity)::INTEGER AS first_shelf,
       ((so_far - 1) // capacity)::INTEGER AS last_shelf
FROM lined_up
"""

GENRE_RATINGS = f"""
WITH {TITLED_RATINGS}
SELECT user_id, item_id, rating, ts FROM titled
WHERE genres = 'Drama' AND ts >= epoch(DATE '1996-08-03')
"""
