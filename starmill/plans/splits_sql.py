"""Reference SQL queries for the split jobs."""

from starmill.plans.common_sql import HOLDOUT, SPLIT, VALID_RATINGS, item_user_model

STRATIFIED_HOLDOUT_SPLIT = f"""
WITH {HOLDOUT} SELECT user_id, item_id, rating, ts, stratum, is_holdout FROM marked
"""

TRAIN_VALIDATION_SPLIT = f"""
WITH {SPLIT}
SELECT user_id, item_id, rating, ts, title, genres, split
FROM sided LEFT JOIN movies USING (item_id)
"""

BUCKETED_SPLIT = f"""
WITH {SPLIT}, {item_user_model("train", 0)}
SELECT user_id, item_id, rating, ts, genres, n_i AS item_n, s_i AS item_sum, split
FROM sided JOIN items USING (item_id) LEFT JOIN movies USING (item_id)
"""

DENSE_CORE_RATINGS = f"""
WITH RECURSIVE {VALID_RATINGS},
passes AS (
    SELECT 0 AS pass, *, count(*) OVER (PARTITION BY user_id) AS n_items,
           count(*) OVER (PARTITION BY item_id) AS n_users
    FROM (SELECT DISTINCT user_id, item_id FROM used)
    UNION ALL
    SELECT pass + 1, user_id, item_id, count(*) OVER (PARTITION BY user_id),
           count(*) OVER (PARTITION BY item_id)
    FROM (SELECT *, min(least(n_items, n_users)) OVER () AS thinnest FROM passes)
    WHERE thinnest < 5 AND n_items >= 5 AND n_users >= 5
),
core AS (
    SELECT * FROM passes QUALIFY min(least(n_items, n_users)) OVER (PARTITION BY pass) >= 5
)
SELECT used.*, n_items, n_users FROM used JOIN core USING (user_id, item_id)
"""

COLD_START_ROWS = f"""
WITH {HOLDOUT},
flagged AS (
    SELECT user_id, item_id, rating, ts, title, genres,
           user_id NOT IN (SELECT user_id FROM kept) AS new_user,
           item_id NOT IN (SELECT item_id FROM kept) AS new_item
    FROM held LEFT JOIN movies USING (item_id)
)
SELECT * FROM flagged WHERE new_user OR new_item
"""

SPLIT_SUMMARY_COMPARISON = f"""
WITH {SPLIT},
cells AS (
    SELECT split, unnest(['user_id', 'item_id', 'rating', 'ts']) AS column_name,
           unnest([user_id::DOUBLE, item_id::DOUBLE, rating, ts::DOUBLE]) AS x
    FROM sided
)
SELECT split, column_name, count(*) AS n, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
       quantile_cont(x, 0.5) AS median, avg(x) AS mean_value, quantile_cont(x, 0.75) AS q3,
       max(x) AS max_value
FROM cells GROUP BY split, column_name
"""

_COLUMN_TYPES = {
    "user_id": "bigint",
    "item_id": "bigint",
    "rating": "double",
    "ts": "bigint",
    "title": "string",
    "genres": "string",
}
_COLUMN_OVERVIEWS = " UNION ALL ".join(
    f"""
SELECT '{split}' AS split, '{name}' AS column_name, {ordinal} AS column_no, '{dtype}' AS data_type,
       count(*) AS n_rows, count(*) - count({name}) AS n_null, count(DISTINCT {name}) AS n_distinct
FROM {split} LEFT JOIN movies USING (item_id)"""
    for split in ("train", "validation")
    for ordinal, (name, dtype) in enumerate(_COLUMN_TYPES.items(), 1)
)

SPLIT_TABLES_OVERVIEW = f"WITH {SPLIT} {_COLUMN_OVERVIEWS}"
