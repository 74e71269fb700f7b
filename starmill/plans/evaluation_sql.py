"""Reference SQL queries for the evaluation jobs."""

from starmill.plans.common_sql import (
    DATE_OF_TS,
    FLAG_HOLDOUT,
    REASSIGN_COLD_START,
    SPLIT,
    VALID_RATINGS,
    WEEK_OF_TS,
    four_effect_model,
    item_user_model,
    weeks_to_nearest_sunday,
)
from starmill.plans.tuning_sql import SWEEP

_VALID_RATINGS_WITH_GENRES = """
used AS (
    SELECT user_id, item_id, rating, ts, genres FROM ratings LEFT JOIN movies USING (item_id)
    WHERE ts IS NOT NULL AND isfinite(rating)
)"""


def _build_scored_ctes(penalty: float) -> str:
    """Build CTEs that join the four effects onto validation rows, under both week rules.

    Requires a preceding ``used`` CTE that includes genres.
    """
    return f"""{FLAG_HOLDOUT}, {REASSIGN_COLD_START}, {four_effect_model("train", penalty)},
scored AS (
    SELECT v.*, mu, b_i, b_u, b_g, by_instant.b_w, by_day.b_w AS b_w_by_day
    FROM validation v JOIN items USING (item_id) JOIN users USING (user_id)
    LEFT JOIN genre_effects g ON v.genres IS NOT DISTINCT FROM g.genres
    LEFT JOIN week_effects by_instant ON by_instant.week = {weeks_to_nearest_sunday("ts")}
    LEFT JOIN week_effects by_day ON by_day.week = {WEEK_OF_TS}, overall
)"""


_SCORED_CTES = _build_scored_ctes(0)


def build_leaderboard_query(ratings_cte: str) -> str:
    """Build the leaderboard query; ``ratings_cte`` defines ``used``, valid ratings with genres."""
    return f"""
WITH {ratings_cte}, {_SCORED_CTES}, {SWEEP},
errors AS (
    SELECT sqrt(avg((rating - mu) ** 2)) AS e1,
           sqrt(avg((rating - mu - b_i) ** 2)) AS e2,
           sqrt(avg((rating - mu - b_i - b_u) ** 2)) AS e3,
           sqrt(avg((rating - mu - b_i - b_u - coalesce(b_g, 0)) ** 2)) AS e4,
           sqrt(avg((rating - mu - b_i - b_u - coalesce(b_g, 0) - coalesce(b_w, 0)) ** 2)) AS e5,
           (SELECT min(rmse) FROM sweep) AS e6
    FROM scored
),
steps AS (
    SELECT 1 AS step, 'mean' AS method, e1 AS rmse FROM errors
    UNION ALL SELECT 2, 'mean + film', e2 FROM errors
    UNION ALL SELECT 3, 'mean + film + user', e3 FROM errors
    UNION ALL SELECT 4, 'mean + film + user + genres', e4 FROM errors
    UNION ALL SELECT 5, 'mean + film + user + genres + week', e5 FROM errors
    UNION ALL SELECT 6, 'mean + regularized film + regularized user', e6 FROM errors
)
SELECT *, lag(rmse) OVER (ORDER BY step) - rmse AS rmse_drop,
       first(rmse) OVER (ORDER BY step) - rmse AS total_drop
FROM steps
"""


MODEL_LEADERBOARD = build_leaderboard_query(_VALID_RATINGS_WITH_GENRES)

VALIDATION_PREDICTIONS = f"""
WITH {_VALID_RATINGS_WITH_GENRES}, {_SCORED_CTES}
SELECT user_id, item_id, rating, ts, mu + b_i + b_u + b_g + b_w AS prediction FROM scored
"""

FOUR_EFFECT_PENALTY_ERRORS = " UNION ALL ".join(f"""(
WITH {_VALID_RATINGS_WITH_GENRES}, {_build_scored_ctes(penalty)}
SELECT {penalty}::DOUBLE AS lam,
       sqrt(avg((rating - mu - b_i - b_u - coalesce(b_g, 0) - coalesce(b_w, 0)) ** 2)) AS rmse
FROM scored
)""" for penalty in (0, 3, 10))

WEEK_MODEL_RMSE = f"""
WITH {_VALID_RATINGS_WITH_GENRES}, {_SCORED_CTES},
errors AS (
    SELECT week_rule, rating,
           rating - mu - b_i - b_u - b_g - if(week_rule = 'day', b_w_by_day, b_w) AS error
    FROM (VALUES ('day'), ('instant')) rules(week_rule) LEFT JOIN scored ON true
)
SELECT week_rule, count(rating) AS n, n - count(error) AS n_missing,
       sqrt(avg(error ** 2)) AS rmse_known, CASE WHEN n_missing = 0 THEN rmse_known END AS rmse
FROM errors GROUP BY week_rule
"""

MEAN_BASELINE_RMSE = f"""
WITH {SPLIT}, {item_user_model("train", 0)}
SELECT 'holdout' AS eval_set, count(rating) AS n, mu, sqrt(avg((rating - mu) ** 2)) AS rmse
FROM overall LEFT JOIN held ON true GROUP BY mu
UNION ALL
SELECT 'validation', count(rating), mu, sqrt(avg((rating - mu) ** 2))
FROM overall LEFT JOIN validation ON true GROUP BY mu
"""

LARGEST_RESIDUALS = f"""
WITH {SPLIT},
film_means AS (SELECT item_id, avg(rating) AS mean FROM train GROUP BY item_id),
misses AS (
    SELECT user_id, item_id, rating, ts, title, rating - mean AS residual
    FROM validation JOIN film_means USING (item_id) LEFT JOIN movies USING (item_id)
)
SELECT (row_number() OVER (ORDER BY round(abs(residual), 6) DESC, item_id, user_id, ts, rating))
           ::INTEGER AS place, *
FROM misses QUALIFY place <= 10
"""

RMSE_BY_ITEM_SUPPORT = f"""
WITH {SPLIT}, {item_user_model("train", 3)}
SELECT (10 ** floor(log10(n_i + 0.5)))::BIGINT AS min_support, count(*) AS n,
       sqrt(avg((rating - mu - s_i / n_i) ** 2)) AS rmse_plain,
       sqrt(avg((rating - mu - b_i) ** 2)) AS rmse_regularized
FROM validation JOIN items USING (item_id), overall GROUP BY ALL
"""

YEARLY_BACKTEST_RMSE = f"""
WITH {VALID_RATINGS},
dated AS (SELECT *, year({DATE_OF_TS})::INTEGER AS rating_year FROM used),
earlier AS (
    SELECT years.rating_year, user_id, item_id, rating
    FROM (SELECT DISTINCT rating_year FROM dated) years
    JOIN dated ON dated.rating_year < years.rating_year
),
means AS (SELECT rating_year, count(*) AS n_train, avg(rating) AS mu FROM earlier GROUP BY ALL),
items AS (
    SELECT rating_year, item_id, sum(rating - mu) / (count(*) + 3) AS b_i
    FROM earlier JOIN means USING (rating_year) GROUP BY ALL
),
users AS (
    SELECT rating_year, user_id, sum(rating - mu - b_i) / (count(*) + 3) AS b_u
    FROM earlier JOIN means USING (rating_year) JOIN items USING (rating_year, item_id) GROUP BY ALL
)
SELECT rating_year, n_train, count(*) AS n, count(*) FILTER (b_i IS NULL OR b_u IS NULL) AS n_cold,
       sqrt(avg((rating - mu - coalesce(b_i, 0) - coalesce(b_u, 0)) ** 2)) AS rmse
FROM dated JOIN means USING (rating_year)
LEFT JOIN items USING (rating_year, item_id) LEFT JOIN users USING (rating_year, user_id)
GROUP BY ALL
"""

EVALUATE_RECOMMENDATIONS = f"""
WITH {SPLIT}, {item_user_model("train", 0)},
scores AS (
    SELECT 'popular' AS method, item_id, n_i AS score FROM items
    UNION ALL SELECT 'plain', item_id, s_i / n_i FROM items
    UNION ALL SELECT 'regularized', item_id, s_i / (n_i + 3) FROM items
),
liked AS (
    SELECT user_id, item_id, 1 AS hit FROM validation WHERE rating >= 4
    EXCEPT SELECT user_id, item_id, 1 FROM train
),
fans AS (SELECT user_id, count(*) AS n_liked FROM liked GROUP BY user_id),
lists AS MATERIALIZED (
    SELECT *, row_number() OVER (
               PARTITION BY method, user_id ORDER BY round(score, 6) DESC, item_id
           ) AS place
    FROM (SELECT * FROM fans, scores) ANTI JOIN train USING (user_id, item_id) QUALIFY place <= 10
),
judged AS (
    SELECT method, user_id, n_liked, count(hit) AS hits,
           coalesce(sum(hit / log2(place + 1)), 0) AS gain
    FROM lists LEFT JOIN liked USING (user_id, item_id) GROUP BY ALL
)
SELECT method, count(*) AS n_users, avg(hits / 10) AS precision_at_10,
       avg(hits / n_liked) AS recall_at_10,
       avg(gain / list_sum([1 / log2(p + 2) FOR p IN range(least(10, n_liked))])) AS ndcg_at_10,
       (SELECT count(DISTINCT item_id) FROM lists WHERE lists.method = judged.method) AS n_items
FROM judged GROUP BY method
"""
