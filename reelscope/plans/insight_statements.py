"""Plain-SQL statements of what the rating history jobs return, for comparison in tests."""

USABLE = "SELECT user_id, item_id, rating, ts FROM ratings WHERE user_id + item_id + ts + rating IS NOT NULL"

RATING_HISTORY_FEATURES = f"""
SELECT user_id, item_id, rating, ts,
       count(*) OVER i AS item_n_before, avg(rating) OVER i AS item_avg_before,
       count(*) OVER u AS user_n_before, avg(rating) OVER u AS user_avg_before
FROM ({USABLE})
WINDOW i AS (PARTITION BY item_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       u AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

RATING_SESSIONS = f"""
WITH gaps AS (SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS gap FROM ({USABLE})),
numbered AS (SELECT *, count(*) FILTER (gap IS NULL OR gap > 1800) OVER (PARTITION BY user_id ORDER BY ts) AS sitting
             FROM gaps)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_ratings, count(DISTINCT item_id) AS n_items,
       avg(rating) AS avg_rating
FROM numbered GROUP BY user_id, sitting
"""

RATING_SHIFTS = f"""
WITH v AS ({USABLE}),
movies AS (SELECT item_id, count(*) AS n, avg(rating) AS m, stddev_pop(rating) AS s FROM v GROUP BY item_id
           HAVING min(rating) < max(rating)),
moments AS (SELECT item_id, ts, count(*) AS n_at, sum(rating) AS sum_at FROM v GROUP BY item_id, ts),
before AS (SELECT item_id, ts, sum(n_at) OVER w AS n_before, sum(sum_at) OVER w AS sum_before FROM moments
           WINDOW w AS (PARTITION BY item_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
drifts AS (SELECT *, abs(sum_before - m * n_before) / (s * sqrt(n)) AS d FROM before JOIN movies USING (item_id)
           WHERE n_before > 0),
ranked AS (SELECT *, max(d) OVER (PARTITION BY item_id) AS most FROM drifts),
first AS (SELECT * FROM ranked WHERE most >= 1.36 AND d >= most - 1e-9
          QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY ts) = 1)
SELECT item_id, ts AS shift_ts, n_before::BIGINT AS n_before, sum_before / n_before AS avg_before,
       (n - n_before)::BIGINT AS n_since, (m * n - sum_before) / (n - n_before) AS avg_since
FROM first
"""
