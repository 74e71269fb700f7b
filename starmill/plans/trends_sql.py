"""Reference SQL query for the mean ratings by period."""

from starmill.plans.common_sql import DATE_OF_TS, VALID_RATINGS

RATING_MEANS_BY_PERIOD = f"""
WITH {VALID_RATINGS},
dated AS (
    SELECT rating, {DATE_OF_TS} AS d,
           make_date(year(d), 1, 1) AS last_new_year, make_date(year(d) + 1, 1, 1) AS next_new_year,
           if(next_new_year - d <= d - last_new_year, next_new_year, last_new_year) AS new_year
    FROM used
),
periods AS (
    SELECT rating, unnest(['day', 'week', 'year']) AS grain,
           unnest([d, d + 3 - dayofweek(d + 3)::INTEGER, new_year]) AS period
    FROM dated
)
SELECT grain, period, count(*) AS n, avg(rating) AS mean_rating FROM periods GROUP BY ALL
"""
