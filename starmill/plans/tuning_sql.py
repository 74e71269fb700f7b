"""Reference SQL queries for the tuning jobs, fitting a separate model for each penalty."""

from starmill.plans.common_sql import PENALTY_GRID, SPLIT, VALID_RATINGS

# ``sweep``: the validation error of the item-user model at each penalty.
SWEEP = f"""{PENALTY_GRID},
train_mean AS (SELECT avg(rating) AS mu, count(*) AS n FROM train),
item_fits AS (
    SELECT lam, item_id, count(*) AS n_i, sum(rating - mu) / (n_i + lam) AS b_i
    FROM train, train_mean, grid GROUP BY lam, item_id
),
user_fits AS (
    SELECT lam, user_id, count(*) AS n_u, sum(rating - mu - b_i) AS s_u, s_u / (n_u + lam) AS b_u
    FROM train JOIN item_fits USING (item_id), train_mean GROUP BY lam, user_id
),
swept AS (
    SELECT *, rating - mu AS centred
    FROM validation JOIN item_fits USING (item_id) JOIN user_fits USING (lam, user_id), train_mean
),
sweep AS (
    SELECT lam, sqrt(avg((centred - b_i - b_u) ** 2)) AS rmse
    FROM grid LEFT JOIN swept USING (lam) GROUP BY lam
)"""

_IS_BEST = "rmse IS NOT NULL AND row_number() OVER (ORDER BY round(rmse, 12), lam) = 1"

ITEM_LAMBDA_SWEEP = f"""
WITH {SPLIT}, {SWEEP},
errors AS (
    SELECT lam, sqrt(avg((centred - b_i) ** 2)) AS rmse
    FROM grid LEFT JOIN swept USING (lam) GROUP BY lam
)
SELECT *, {_IS_BEST} AS is_best FROM errors
"""

ITEM_USER_LAMBDA_SWEEP = (
    f"WITH {SPLIT}, {SWEEP} SELECT *, {_IS_BEST} AS is_best FROM sweep"
)

LAMBDA_ERROR_SURFACE = f"""
WITH {SPLIT}, {SWEEP}
SELECT swept.lam AS lam_item, grid.lam AS lam_user, count(*) AS n,
       sqrt(avg((centred - b_i - s_u / (n_u + grid.lam)) ** 2)) AS rmse
FROM swept, grid GROUP BY ALL
"""

SEPARATE_LAMBDA_SEARCH = f"""
SELECT * FROM ({LAMBDA_ERROR_SURFACE}) ORDER BY round(rmse, 12), lam_item, lam_user LIMIT 1
"""

TUNE_AND_SAVE_MODEL = f"""
WITH {SPLIT}, {SWEEP},
best AS (SELECT lam FROM sweep ORDER BY round(rmse, 12), lam LIMIT 1)
SELECT 'item' AS kind, item_id AS id, n_i AS n, b_i AS effect, lam
FROM item_fits JOIN best USING (lam)
UNION ALL SELECT 'user', user_id, n_u, b_u, lam FROM user_fits JOIN best USING (lam)
UNION ALL SELECT 'mean', NULL, n, mu, lam FROM train_mean, best
"""

CROSS_VALIDATED_LAMBDA = f"""
WITH {SPLIT}, {SWEEP},
folded AS (
    SELECT user_id, item_id, rating, ('0x' || right(digest, 8))::BIGINT % 5 AS fold FROM train
),
others AS (
    SELECT user_id, item_id, rating, range AS fold FROM folded, range(5) WHERE folded.fold <> range
),
fold_means AS (SELECT fold, avg(rating) AS mu FROM others GROUP BY fold),
fold_items AS (
    SELECT fold, lam, item_id, sum(rating - mu) / (count(*) + lam) AS b_i
    FROM others JOIN fold_means USING (fold), grid GROUP BY fold, lam, item_id
),
fold_users AS (
    SELECT fold, lam, user_id, sum(rating - mu - b_i) / (count(*) + lam) AS b_u
    FROM others JOIN fold_means USING (fold) JOIN fold_items USING (fold, item_id)
    GROUP BY fold, lam, user_id
),
errors AS (
    SELECT lam, sqrt(avg((rating - mu - coalesce(b_i, 0) - coalesce(b_u, 0)) ** 2)) AS rmse
    FROM grid LEFT JOIN folded ON true
    LEFT JOIN fold_means USING (fold)
    LEFT JOIN fold_items USING (fold, lam, item_id)
    LEFT JOIN fold_users USING (fold, lam, user_id)
    GROUP BY lam
),
judged AS (SELECT *, {_IS_BEST} AS is_best FROM errors)
SELECT lam, judged.rmse AS cv_rmse, CASE WHEN is_best THEN sweep.rmse END AS validation_rmse
FROM judged JOIN sweep USING (lam)
"""

RETRAIN_AND_PROMOTE_MODEL = f"""
WITH {VALID_RATINGS}, {PENALTY_GRID},
arrived AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY logged_at DESC, event_id DESC) AS age,
           count(*) OVER () AS n_events, ceil(n_events / 10) AS tenth
    FROM (SELECT DISTINCT * FROM rating_feed WHERE ts IS NOT NULL AND isfinite(rating))
),
fits(fit, tenths_unseen) AS (VALUES ('current', 99), ('tuning', 2), ('candidate', 1)),
learned AS MATERIALIZED (
    SELECT *, rating - avg(rating) OVER (PARTITION BY fit) AS centred
    FROM (
        SELECT fit, user_id, item_id, rating FROM fits, used
        UNION ALL
        SELECT fit, user_id, item_id, rating FROM fits, arrived WHERE age > tenths_unseen * tenth
    )
),
means AS (
    SELECT fit, avg(rating) AS mu, count(rating) AS n_train
    FROM fits LEFT JOIN learned USING (fit) GROUP BY fit
),
items AS (
    SELECT fit, lam, item_id, sum(centred) / (count(*) + lam) AS b_i
    FROM learned, grid GROUP BY fit, lam, item_id
),
users AS (
    SELECT fit, lam, user_id, sum(centred - b_i) / (count(*) + lam) AS b_u
    FROM learned JOIN items USING (fit, item_id) GROUP BY fit, lam, user_id
),
errors AS MATERIALIZED (
    SELECT fit AS model, lam, n_train, count(*) AS n_test,
           count(*) FILTER (b_i IS NULL OR b_u IS NULL) AS n_cold,
           sqrt(avg((rating - mu - coalesce(b_i, 0) - coalesce(b_u, 0)) ** 2)) AS rmse
    FROM (SELECT * FROM arrived, means, grid)
    LEFT JOIN items USING (fit, lam, item_id)
    LEFT JOIN users USING (fit, lam, user_id)
    WHERE n_events >= 2 AND ceil(age / tenth) = IF(fit = 'tuning', 2, 1)
    GROUP BY ALL
),
chosen AS (SELECT lam FROM errors WHERE model = 'tuning' ORDER BY round(rmse, 12), lam LIMIT 1)
SELECT *, row_number() OVER (ORDER BY round(rmse, 12), model DESC) = 1 AS is_live
FROM errors
WHERE (model = 'current' AND lam = 3) OR (model = 'candidate' AND lam = (SELECT lam FROM chosen))
"""
