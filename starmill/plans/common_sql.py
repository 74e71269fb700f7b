"""Common table expressions (CTEs) shared by the jobs' DuckDB reference queries.

The queries favour obvious correctness over performance. They read from views named after the
tables in a data folder.
"""

VALID_RATINGS = """
used AS (
    SELECT user_id, item_id, rating, ts FROM ratings WHERE ts IS NOT NULL AND isfinite(rating)
)"""

TITLED_RATINGS = f"""{VALID_RATINGS},
titled AS (SELECT used.*, title, genres FROM used LEFT JOIN movies USING (item_id))"""

# Builds ``marked`` from ``used``, adding each row's stratum and holdout flag.
FLAG_HOLDOUT = """
breaks AS (SELECT DISTINCT unnest(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1])) AS b FROM used),
stratified AS (
    SELECT *,
           greatest(1, (SELECT count(*) FROM breaks WHERE b < rating))::INTEGER AS stratum,
           md5('1:' || user_id || ':' || item_id || ':' || ts) AS digest
    FROM used
),
marked AS MATERIALIZED (
    SELECT *,
           row_number() OVER (PARTITION BY stratum ORDER BY digest, rating, stratified)
               <= (count(*) OVER (PARTITION BY stratum) + 9) // 10 AS is_holdout
    FROM stratified
),
kept AS (SELECT * FROM marked WHERE NOT is_holdout),
held AS (SELECT * FROM marked WHERE is_holdout)"""

# Splits ``marked`` into ``train`` and ``validation``, moving cold-start holdout rows to ``train``.
REASSIGN_COLD_START = """
sided AS MATERIALIZED (
    SELECT *,
           CASE WHEN is_holdout
                     AND user_id IN (SELECT user_id FROM kept)
                     AND item_id IN (SELECT item_id FROM kept)
                THEN 'validation' ELSE 'train' END AS split
    FROM marked
),
train AS (SELECT * FROM sided WHERE split = 'train'),
validation AS (SELECT * FROM sided WHERE split = 'validation')"""

HOLDOUT = f"{VALID_RATINGS}, {FLAG_HOLDOUT}"
SPLIT = f"{VALID_RATINGS}, {FLAG_HOLDOUT}, {REASSIGN_COLD_START}"

PENALTY_GRID = "grid AS (SELECT range / 4 AS lam FROM range(41))"

DATE_OF_TS = "(DATE '1970-01-01' + floor(ts / 86400)::INTEGER)"


def weeks_to_nearest_sunday(ts_expr: str) -> str:
    """Return SQL for the weeks from 1970-01-04 to the Sunday midnight nearest a Unix timestamp."""
    return f"floor(({ts_expr} - 3 * 86400) / 604800 + 0.5)"


WEEK_OF_TS = weeks_to_nearest_sunday("floor(ts / 86400) * 86400")


def week_to_date(week_expr: str) -> str:
    """Return SQL that converts a number of weeks since 1970-01-04 to a date."""
    return f"(DATE '1970-01-04' + 7 * {week_expr}::INTEGER)"


def item_user_model(table: str, penalty: float) -> str:
    """Build CTEs for the global mean (``overall``) and the ``items`` and ``users`` effects."""
    return f"""
overall AS (SELECT avg(rating) AS mu FROM {table}),
items AS (
    SELECT item_id, count(*) AS n_i, sum(rating - mu) AS s_i, s_i / (n_i + {penalty}) AS b_i
    FROM {table}, overall GROUP BY item_id
),
users AS (
    SELECT user_id, count(*) AS n_u, sum(rating - mu - b_i) / (n_u + {penalty}) AS b_u
    FROM {table} JOIN items USING (item_id), overall GROUP BY user_id
)"""


def four_effect_model(table: str, penalty: float = 0) -> str:
    """Build the item and user model CTEs, followed by ``genre_effects`` and ``week_effects``."""
    return f"""{item_user_model(table, penalty)},
leftover AS (
    SELECT genres, {WEEK_OF_TS} AS week, rating - mu - b_i - b_u AS residual
    FROM {table} JOIN items USING (item_id) JOIN users USING (user_id), overall
),
genre_effects AS (
    SELECT genres, count(*) AS n, sum(residual) / (count(*) + {penalty}) AS b_g
    FROM leftover GROUP BY genres
),
week_effects AS (
    SELECT week, count(*) AS n, sum(residual - b_g) / (count(*) + {penalty}) AS b_w
    FROM leftover l JOIN genre_effects g ON l.genres IS NOT DISTINCT FROM g.genres
    GROUP BY week
)"""


def histogram(ctes: str, values_query: str, min_values: int) -> str:
    """Build a complete query for a 30-bin histogram of column ``x`` in ``values_query``."""
    return f"""
WITH {ctes},
xs AS MATERIALIZED ({values_query}),
width AS (
    SELECT (max(x) - min(x)) / 29 AS w FROM xs
    HAVING count(*) >= {min_values} AND max(x) - min(x) > 1e-12
),
binned AS (SELECT ceil(x / w - 0.5 - 1e-8)::BIGINT AS bin FROM xs, width),
bins AS (SELECT unnest(generate_series(min(bin), max(bin))) AS bin FROM binned)
SELECT bin, bin * w AS center, (SELECT count(*) FROM binned b WHERE b.bin = bins.bin) AS n
FROM bins, width
"""


def top_twenty(column: str, table: str) -> str:
    """Build a query for the 20 most frequent values of ``column``, including ties."""
    return f"""
SELECT {column}, count(*) AS n, (rank() OVER (ORDER BY count(*) DESC))::INTEGER AS place
FROM {table} GROUP BY {column} QUALIFY place <= 20"""
