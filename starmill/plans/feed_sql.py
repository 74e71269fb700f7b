"""Reference SQL queries for the feed jobs' final results, computed in one batch over all events."""

from starmill.plans.common_sql import (
    VALID_RATINGS,
    WEEK_OF_TS,
    item_user_model,
    week_to_date,
    top_twenty,
)

_COUNTED = """
counted AS (SELECT DISTINCT * FROM rating_feed WHERE ts IS NOT NULL AND isfinite(rating))"""

STREAM_INGEST_RATINGS = f"""
WITH {_COUNTED} SELECT counted.*, title, genres FROM counted LEFT JOIN movies USING (item_id)
"""

STREAM_ITEM_EFFECTS = f"""
WITH {_COUNTED}, {item_user_model("counted", 3)}
SELECT item_id, n_i AS n, s_i / n_i AS original, b_i AS regularized FROM items
"""

STREAM_USER_PARAMS = f"""
WITH {_COUNTED}
SELECT user_id, count(*) AS n, avg(rating) AS mean_rating, stddev_samp(rating) AS sd
FROM counted GROUP BY user_id
"""

STREAM_WEEKLY_MEANS = f"""
WITH {_COUNTED}
SELECT {week_to_date(WEEK_OF_TS)} AS week, count(*) AS n, avg(rating) AS mean_rating
FROM counted GROUP BY ALL
"""

STREAM_TOP_TITLES = f"""
WITH {_COUNTED} {top_twenty("title", "counted LEFT JOIN movies USING (item_id)")}
"""

STREAM_MODEL_RMSE = f"""
WITH {_COUNTED}, {VALID_RATINGS}, {item_user_model("used", 3)}
SELECT DATE '1970-01-01' + floor(epoch(logged_at) / 86400)::INTEGER AS logged_on, count(*) AS n,
       count(*) FILTER (b_i IS NULL OR b_u IS NULL) AS n_cold,
       sqrt(avg((rating - mu - coalesce(b_i, 0) - coalesce(b_u, 0)) ** 2)) AS rmse
FROM counted LEFT JOIN items USING (item_id) LEFT JOIN users USING (user_id), overall
GROUP BY ALL
"""

_EVERYTHING = f"""{_COUNTED}, {VALID_RATINGS},
everything AS (
    SELECT user_id, item_id, rating, ts, event_id FROM counted
    UNION ALL SELECT *, NULL FROM used
)"""

MERGE_ITEM_STATS = f"""
WITH {_EVERYTHING}
SELECT item_id, count(*) AS n, count(event_id) AS n_new, sum(rating) AS rating_sum,
       sum(rating - (SELECT avg(rating) FROM everything)) / (count(*) + 3) AS b_i
FROM everything GROUP BY item_id
"""

UPSERT_LATEST_RATINGS = f"""
WITH {_EVERYTHING}
SELECT * FROM everything
QUALIFY row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY ts DESC, event_id DESC NULLS LAST, rating DESC
) = 1
"""

CURRENT_GENRE_RATINGS = f"""
WITH {VALID_RATINGS}, {_COUNTED},
together AS (FROM used UNION ALL BY NAME FROM counted)
SELECT user_id, item_id, rating, ts FROM together JOIN movies USING (item_id)
WHERE genres = 'Drama' AND ts >= epoch(DATE '1996-08-03')
"""
