"""Reference SQL queries for the density and posterior jobs."""

from starmill.plans.common_sql import HOLDOUT

_USER_STATS_CTES = f"""{HOLDOUT},
users AS (
    SELECT user_id, avg(rating) AS mean, row_number() OVER (ORDER BY user_id) AS k,
           CASE WHEN min(rating) < max(rating) THEN stddev_samp(rating) END AS sd
    FROM kept GROUP BY user_id
)"""

_NORMAL_DENSITY = "exp(-(((rating - mean) / sd) ** 2) / 2) / (sd * sqrt(2 * pi()))"

BAYES_POSTERIOR = f"""
WITH {_USER_STATS_CTES},
weighed AS (
    SELECT *,
           (SELECT avg((rating = 1)::DOUBLE) FROM kept) AS prior,
           (SELECT {_NORMAL_DENSITY} FROM users WHERE k = 2) AS f1,
           (SELECT {_NORMAL_DENSITY} FROM users WHERE k = 3) AS f0
    FROM held
)
SELECT user_id, item_id, rating, ts,
       f1 * prior / nullif(f1 * prior + f0 * (1 - prior), 0) AS posterior
FROM weighed
"""

HOLDOUT_USER_DENSITIES = f"""
WITH {_USER_STATS_CTES}
SELECT user_id, item_id, rating, ts, {_NORMAL_DENSITY} AS density FROM held LEFT JOIN users USING (user_id)
"""
