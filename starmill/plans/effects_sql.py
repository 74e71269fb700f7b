"""Reference SQL queries for the effect and recommendation jobs."""

from starmill.plans.common_sql import (
    TITLED_RATINGS,
    VALID_RATINGS,
    four_effect_model,
    histogram,
    item_user_model,
    week_to_date,
    weeks_to_nearest_sunday,
)

_PLAIN = f"{VALID_RATINGS}, {item_user_model('used', 0)}"
_REGULARIZED = f"{VALID_RATINGS}, {item_user_model('used', 3)}"

ITEM_EFFECTS = (
    f"WITH {_PLAIN} SELECT item_id, n_i AS n, s_i AS residual_sum, b_i FROM items"
)

REGULARIZED_ITEM_EFFECTS = (
    f"WITH {_REGULARIZED} SELECT item_id, n_i AS n, b_i FROM items"
)

ITEM_EFFECT_HISTOGRAM = histogram(_PLAIN, "SELECT b_i AS x FROM items", 1)

USER_EFFECTS = f"WITH {_PLAIN} SELECT user_id, n_u AS n, b_u FROM users"

REGULARIZED_USER_EFFECTS = (
    f"WITH {_REGULARIZED} SELECT user_id, n_u AS n, b_u FROM users"
)

GENRE_EFFECTS = (
    f"WITH {TITLED_RATINGS}, {four_effect_model('titled')} SELECT * FROM genre_effects"
)

WEEK_EFFECTS = f"""
WITH {TITLED_RATINGS}, {four_effect_model("titled")}
SELECT {week_to_date("week")} AS week, n, b_w FROM week_effects
"""


def _best_and_worst(condition: str) -> str:
    return f"""
SELECT side,
       (row_number() OVER (PARTITION BY side ORDER BY sign * round(b_i, 6), item_id))::INTEGER
           AS place,
       item_id, title, b_i, n_i AS n
FROM items LEFT JOIN movies USING (item_id), (VALUES ('best', -1), ('worst', 1)) sides(side, sign)
WHERE {condition} QUALIFY place <= 10
"""


BEST_WORST_ITEMS = f"WITH {_PLAIN} {_best_and_worst('title IS NOT NULL')}"

BEST_WORST_ITEMS_REGULARIZED = f"WITH {_REGULARIZED} {_best_and_worst('true')}"

BEST_ITEMS_PER_GENRES = f"""
WITH {_REGULARIZED}
SELECT genres,
       (row_number() OVER (PARTITION BY genres ORDER BY round(b_i, 6) DESC, item_id))::INTEGER
           AS place,
       item_id, title, b_i, n_i AS n
FROM items LEFT JOIN movies USING (item_id) QUALIFY place <= 10
"""

SHRINKAGE_COMPARISON = f"""
WITH {_REGULARIZED}
SELECT item_id, n_i AS n, sqrt(n_i) AS sqrt_n, s_i / n_i AS original, b_i AS regularized,
       count(*) OVER (PARTITION BY round(s_i / n_i, 6), round(b_i, 6)) AS n_overlap
FROM items
"""

RECOMMEND_TOP_ITEMS = f"""
WITH {_REGULARIZED},
ranked AS (
    SELECT item_id, b_i, row_number() OVER (ORDER BY round(b_i, 6) DESC, item_id) AS k
    FROM items JOIN movies USING (item_id) WHERE title IS NOT NULL
),
reachable AS (SELECT * FROM users JOIN ranked ON k <= n_u + 10)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY k))::INTEGER AS place, item_id,
       mu + b_i + b_u AS prediction
FROM reachable ANTI JOIN used USING (user_id, item_id), overall QUALIFY place <= 10
"""

SCORE_NEW_RATINGS = f"""
WITH {_REGULARIZED}
SELECT DISTINCT event_id, user_id, item_id, b_u IS NULL AS new_user, b_i IS NULL AS new_item,
       mu + coalesce(b_i, 0) + coalesce(b_u, 0) AS prediction
FROM rating_feed LEFT JOIN items USING (item_id) LEFT JOIN users USING (user_id), overall
"""

SCORE_FEED_WITH_FOUR_EFFECTS = f"""
WITH {TITLED_RATINGS}, {four_effect_model("titled")},
arrived AS (
    SELECT DISTINCT event_id, user_id, item_id, genres, {weeks_to_nearest_sunday("ts")} AS week
    FROM rating_feed LEFT JOIN movies USING (item_id)
)
SELECT event_id, user_id, item_id, b_i, b_u, b_g, b_w, mu + b_i + b_u + b_g + b_w AS prediction,
       mu + coalesce(b_i, 0) + coalesce(b_u, 0) + coalesce(b_g, 0) + coalesce(b_w, 0) AS fallback
FROM arrived a
LEFT JOIN items USING (item_id)
LEFT JOIN users USING (user_id)
LEFT JOIN week_effects USING (week)
LEFT JOIN genre_effects g ON a.genres IS NOT DISTINCT FROM g.genres, overall
"""

_NEIGHBOURS = f"""{_REGULARIZED},
residuals AS MATERIALIZED (
    SELECT user_id, item_id, avg(rating - mu - b_i - b_u) AS r
    FROM used JOIN items USING (item_id) JOIN users USING (user_id), overall GROUP BY ALL
),
norms AS (SELECT item_id, sqrt(sum(r * r)) AS norm FROM residuals GROUP BY item_id),
scaled AS (SELECT * FROM residuals JOIN norms USING (item_id) WHERE norm > 1e-9),
pairs AS (
    SELECT a.item_id, b.item_id AS similar_id, count(*) AS n_common,
           sum(a.r * b.r / a.norm / b.norm) AS similarity
    FROM scaled a JOIN scaled b USING (user_id) WHERE a.item_id <> b.item_id GROUP BY ALL
),
neighbours AS (
    SELECT item_id,
           (row_number() OVER (
               PARTITION BY item_id ORDER BY round(similarity, 6) DESC, similar_id
           ))::INTEGER AS place,
           similar_id, n_common, similarity
    FROM pairs WHERE n_common >= 5 AND round(similarity, 6) > 0 QUALIFY place <= 10
)"""

SIMILAR_ITEMS = f"WITH {_NEIGHBOURS} SELECT * FROM neighbours"

RECOMMEND_FROM_SIMILAR_ITEMS = f"""
WITH {_NEIGHBOURS},
offers AS (
    SELECT user_id, item_id AS source, similar_id AS item_id, r * similarity AS contribution
    FROM residuals JOIN neighbours USING (item_id)
),
scored AS (
    SELECT user_id, item_id, sum(contribution) AS score, count(*) AS n_sources,
           first(source ORDER BY round(contribution, 6) DESC, source) AS because_id
    FROM offers ANTI JOIN residuals USING (user_id, item_id) GROUP BY ALL
)
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, item_id))::INTEGER
           AS place,
       item_id, score, n_sources, because_id
FROM scored WHERE round(score, 6) > 0 QUALIFY place <= 10
"""
