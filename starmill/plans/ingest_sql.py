"""Reference SQL queries for the ingestion and export jobs."""

from starmill.plans.common_sql import VALID_RATINGS, item_user_model

# ``checked``: every rating line with its fields ``p`` and rejection ``reason`` (null if valid).
CHECKED_RATING_LINES = r"""
pieces AS (
    SELECT *, regexp_split_to_array(line, '::|\t') AS p FROM rating_lines
),
checked AS (
    SELECT *,
           CASE WHEN len(p) <> 4 THEN 'field_count'
                WHEN NOT regexp_full_match(p[1], ' *[0-9]{1,18} *') THEN 'user_id'
                WHEN NOT regexp_full_match(p[2], ' *[0-9]{1,18} *') THEN 'item_id'
                WHEN NOT regexp_full_match(p[3], ' *([0-9]{1,18}(\.[0-9]+)?|NA)? *') THEN 'rating'
                WHEN NOT regexp_full_match(p[4], ' *([0-9]{1,18}|NA)? *') THEN 'ts'
           END AS reason
    FROM pieces
)"""

REJECTED_RATING_LINES = f"""
WITH {CHECKED_RATING_LINES}
SELECT line_id, file_name, line, reason FROM checked WHERE reason IS NOT NULL
"""

ENRICH_RATINGS = (
    "SELECT ratings.*, title, genres FROM ratings LEFT JOIN movies USING (item_id)"
)

EXPORT_ITEM_REPORT_TSV = f"""
WITH {VALID_RATINGS}, {item_user_model("used", 0)}
SELECT movies.*, coalesce(n_i, 0) AS n, b_i FROM movies LEFT JOIN items USING (item_id)
"""
