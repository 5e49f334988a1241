"""Plain-SQL statements of what the deterministic jobs return.

Each constant states one job's result in DuckDB SQL over views named like
the raw tables (``ratings``, ``movies``, ``rating_feed``).  They are written
for clarity, not speed (the splits number every row in one window), and
serve as independent statements to compare the Spark jobs against.
"""

from __future__ import annotations

USABLE_RATINGS = """
usable AS (
  SELECT user_id, item_id, rating, ts FROM ratings
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
)"""

# Train is the first floor(N * r) rows by (ts, user_id, item_id, rating); test is
# the distinct later rows equal to no training row.
TIME_SPLITS = USABLE_RATINGS + """,
ordered AS (
  SELECT *, row_number() OVER (ORDER BY ts, user_id, item_id, rating) AS seq FROM usable
),
total AS (SELECT count(*) AS n FROM usable),
ratios AS (SELECT unnest([CAST(0.4 AS DOUBLE), CAST(0.6 AS DOUBLE), CAST(0.8 AS DOUBLE)]) AS train_ratio),
cuts AS (SELECT train_ratio, n, CAST(floor(n * train_ratio) AS BIGINT) AS k FROM ratios, total),
train AS (
  SELECT c.train_ratio, o.user_id, o.item_id, o.rating, o.ts FROM ordered o JOIN cuts c ON o.seq <= c.k
),
test AS (
  SELECT c.train_ratio, o.user_id, o.item_id, o.rating, o.ts FROM ordered o JOIN cuts c ON o.seq > c.k
  EXCEPT
  SELECT train_ratio, user_id, item_id, rating, ts FROM train
),
scorable AS (
  SELECT * FROM test t
  WHERE EXISTS (SELECT 1 FROM train r WHERE r.train_ratio = t.train_ratio AND r.user_id = t.user_id)
    AND EXISTS (SELECT 1 FROM train r WHERE r.train_ratio = t.train_ratio AND r.item_id = t.item_id)
)"""

TEMPORAL_SPLITS = "WITH " + TIME_SPLITS + """
SELECT train_ratio, 'train' AS subset, user_id, item_id, rating, ts FROM train
UNION ALL
SELECT train_ratio, 'test' AS subset, user_id, item_id, rating, ts FROM test"""

SPLIT_FRACTIONS = "WITH " + TIME_SPLITS + """,
sizes AS (
  SELECT train_ratio, 'train' AS subset, count(*) AS n_rows FROM train GROUP BY train_ratio
  UNION ALL
  SELECT train_ratio, 'test' AS subset, count(*) AS n_rows FROM test GROUP BY train_ratio
)
SELECT s.train_ratio, s.subset, s.n_rows, s.n_rows / CAST(t.n AS DOUBLE) AS fraction FROM sizes s, total t"""

SPLIT_CUTOFFS = "WITH " + TIME_SPLITS + """
SELECT train_ratio, n AS n_rows, k AS n_train FROM cuts"""

TRAIN_PREFIX = "WITH " + TIME_SPLITS + """
SELECT user_id, item_id, rating, ts FROM train WHERE train_ratio = 0.8"""

TEST_REMAINDER = "WITH " + TIME_SPLITS + """
SELECT user_id, item_id, rating, ts FROM test WHERE train_ratio = 0.8"""

SPLIT_BOUNDARY = "WITH " + TIME_SPLITS + """,
bounds AS (
  SELECT c.train_ratio, (SELECT ts FROM ordered o WHERE o.seq = c.k) AS boundary_ts FROM cuts c
)
SELECT b.train_ratio, b.boundary_ts,
  CASE WHEN b.boundary_ts IS NULL THEN NULL ELSE
    (SELECT count(*) FROM train r WHERE r.train_ratio = b.train_ratio AND r.ts = b.boundary_ts) END
    AS n_train_at_boundary,
  CASE WHEN b.boundary_ts IS NULL THEN NULL ELSE
    (SELECT count(*) FROM test t WHERE t.train_ratio = b.train_ratio AND t.ts = b.boundary_ts) END
    AS n_test_at_boundary
FROM bounds b"""

SCORABLE_TEST_ROWS = "WITH " + TIME_SPLITS + """
SELECT train_ratio, user_id, item_id, rating, ts FROM scorable"""

COLD_START_BY_RATIO = "WITH " + TIME_SPLITS + """
SELECT c.train_ratio,
  (SELECT count(*) FROM test t WHERE t.train_ratio = c.train_ratio) AS n_test,
  (SELECT count(*) FROM scorable s WHERE s.train_ratio = c.train_ratio) AS n_scorable,
  (SELECT count(*) FROM test t WHERE t.train_ratio = c.train_ratio AND NOT EXISTS
     (SELECT 1 FROM train r WHERE r.train_ratio = t.train_ratio AND r.user_id = t.user_id)) AS n_new_user,
  (SELECT count(*) FROM test t WHERE t.train_ratio = c.train_ratio AND NOT EXISTS
     (SELECT 1 FROM train r WHERE r.train_ratio = t.train_ratio AND r.item_id = t.item_id)) AS n_new_item
FROM cuts c"""

MEAN_BASELINE_METRICS = "WITH " + TIME_SPLITS + """,
means AS (SELECT train_ratio, avg(rating) AS mu FROM train GROUP BY train_ratio),
errs AS (SELECT s.train_ratio, s.rating - m.mu AS err FROM scorable s JOIN means m USING (train_ratio))
SELECT c.train_ratio, count(e.err) AS n_scored, sqrt(avg(e.err * e.err)) AS rmse, avg(e.err * e.err) AS mse,
  avg(abs(e.err)) AS mae
FROM cuts c LEFT JOIN errs e USING (train_ratio) GROUP BY c.train_ratio"""

CHRONOLOGICAL_ORDER = "WITH " + USABLE_RATINGS + """
SELECT row_number() OVER (ORDER BY ts, user_id, item_id, rating) AS seq, user_id, item_id, rating, ts
FROM usable"""

PREVIEW_ROWS = "WITH " + USABLE_RATINGS + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY ts, user_id, item_id, rating) AS INTEGER) AS row_rank,
         user_id, item_id, rating, ts FROM usable)
WHERE row_rank <= 20"""

RATING_COUNT = "WITH " + USABLE_RATINGS + """
SELECT (SELECT count(*) FROM ratings) AS n_rows, (SELECT count(*) FROM usable) AS n_valid,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM usable)) AS n_distinct_valid"""

DISTINCT_RATINGS = "WITH " + USABLE_RATINGS + """
SELECT DISTINCT user_id, item_id, rating, ts FROM usable"""

LATEST_RATINGS = "WITH " + USABLE_RATINGS + """
SELECT user_id, item_id, rating, ts FROM usable
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, rating DESC) = 1"""

MOVIE_GENRES = """
SELECT item_id, CAST(genre_pos AS INTEGER) AS genre_pos, genre FROM (
  SELECT item_id, generate_subscripts(g, 1) AS genre_pos, unnest(g) AS genre
  FROM (SELECT item_id, string_split(genres, '|') AS g FROM movies WHERE genres IS NOT NULL))"""

CATALOG_GENRE_COUNTS = """
WITH counts AS (
  SELECT genre, count(*) AS genre_count FROM (
    SELECT unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL)
  GROUP BY genre)
SELECT CAST(row_number() OVER (ORDER BY genre_count DESC, genre) AS INTEGER) AS genre_rank, genre, genre_count
FROM counts"""

ITEM_MEAN_RATINGS = "WITH " + USABLE_RATINGS + """
SELECT item_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM usable GROUP BY item_id"""

TOP_RATED_ITEMS = "WITH " + USABLE_RATINGS + """
SELECT item_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM usable GROUP BY item_id
HAVING avg(rating) >= 4.0"""

TOP_ITEM_DETAILS = "WITH " + USABLE_RATINGS + """,
top AS (SELECT item_id, avg(rating) AS avg_rating FROM usable GROUP BY item_id HAVING avg(rating) >= 4.0)
SELECT t.item_id, m.title, m.genres, t.avg_rating FROM top t JOIN movies m USING (item_id)"""

ITEM_POPULARITY_TOP = "WITH " + USABLE_RATINGS + """,
per_item AS (SELECT item_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM usable GROUP BY item_id),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, item_id) AS INTEGER) AS pop_rank, * FROM per_item)
SELECT r.pop_rank, r.item_id, m.title, r.n_ratings, r.avg_rating
FROM ranked r LEFT JOIN movies m USING (item_id) WHERE r.pop_rank <= 10"""

GENRE_MEAN_RATINGS = "WITH " + USABLE_RATINGS + """,
genres AS (SELECT item_id, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL)
SELECT g.genre, count(*) AS n_ratings, avg(u.rating) AS avg_rating
FROM usable u JOIN genres g USING (item_id) GROUP BY g.genre"""

RATING_DISTRIBUTION = """
SELECT rating, count(*) AS n_rows,
  count(*) / CAST((SELECT count(*) FROM ratings WHERE rating IS NOT NULL) AS DOUBLE) AS share
FROM ratings WHERE rating IS NOT NULL GROUP BY rating"""

MONTHLY_RATING_VOLUME = "WITH " + USABLE_RATINGS + """
SELECT strftime(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER), '%Y-%m') AS month,
  count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating
FROM usable GROUP BY 1"""

USER_ACTIVITY_SUMMARY = "WITH " + USABLE_RATINGS + """
SELECT user_id, count(*) AS n_ratings, count(DISTINCT item_id) AS n_items, avg(rating) AS avg_rating,
  min(ts) AS first_ts, max(ts) AS last_ts
FROM usable GROUP BY user_id"""

TOP_RATERS = """
WITH per_user AS (SELECT user_id, count(*) AS n_ratings FROM ratings GROUP BY user_id),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, user_id) AS INTEGER) AS rater_rank, *
           FROM per_user)
SELECT rater_rank, user_id, n_ratings, n_ratings / CAST((SELECT count(*) FROM ratings) AS DOUBLE) AS share
FROM ranked WHERE rater_rank <= 10"""

RATINGS_PARTITIONED_EXPORT = "WITH " + USABLE_RATINGS + """
SELECT CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS year,
  count(*) AS n_rows
FROM usable GROUP BY 1"""

RATINGS_QUALITY_REPORT = """
WITH copies AS (SELECT user_id, item_id, rating, ts, count(*) AS n FROM ratings GROUP BY ALL),
checks AS (
  SELECT 'total' AS "check", count(*) AS n_rows FROM ratings
  UNION ALL SELECT 'null_item', count(*) FILTER (WHERE item_id IS NULL) FROM ratings
  UNION ALL SELECT 'null_rating', count(*) FILTER (WHERE rating IS NULL) FROM ratings
  UNION ALL SELECT 'null_ts', count(*) FILTER (WHERE ts IS NULL) FROM ratings
  UNION ALL SELECT 'rating_off_grid', count(*) FILTER (
    WHERE rating IS NOT NULL AND NOT (rating >= 0.5 AND rating <= 5.0 AND floor(rating * 2) = rating * 2))
    FROM ratings
  UNION ALL SELECT 'ts_not_positive', count(*) FILTER (WHERE ts <= 0) FROM ratings
  UNION ALL SELECT 'ts_after_2030', count(*) FILTER (WHERE ts >= 1893456000) FROM ratings
  UNION ALL SELECT 'repeated_rows', coalesce(sum(n - 1), 0) FROM copies
  UNION ALL SELECT 're_rated_pairs', count(*) FROM (
    SELECT user_id, item_id FROM copies WHERE item_id IS NOT NULL GROUP BY user_id, item_id
    HAVING count(*) >= 2)
  UNION ALL SELECT 'unknown_item', count(*) FROM ratings r
    WHERE r.item_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM movies m WHERE m.item_id = r.item_id)
)
SELECT "check", CAST(n_rows AS BIGINT) AS n_rows FROM checks"""

CATALOG_QUALITY_REPORT = """
WITH m AS (SELECT *, string_split(genres, '|') AS g FROM movies),
checks AS (
  SELECT 'total' AS "check", count(*) AS n_movies FROM m
  UNION ALL SELECT 'null_genres', count(*) FILTER (WHERE genres IS NULL) FROM m
  UNION ALL SELECT 'empty_genres', count(*) FILTER (WHERE genres = '') FROM m
  UNION ALL SELECT 'no_genre_marker', count(*) FILTER (WHERE genres = '(no genre)') FROM m
  UNION ALL SELECT 'repeated_genre', count(*) FILTER (WHERE len(list_distinct(g)) < len(g)) FROM m
  UNION ALL SELECT 'blank_in_genre', count(*) FILTER (
    WHERE len(list_filter(g, lambda x: regexp_matches(x, '^ | $'))) > 0) FROM m
  UNION ALL SELECT 'not_title_case', count(*) FILTER (
    WHERE len(list_filter(g, lambda x: regexp_matches(x, '^\\p{Ll}'))) > 0) FROM m
  UNION ALL SELECT 'title_blank_edges', count(*) FILTER (WHERE regexp_matches(title, '^ | $')) FROM m
  UNION ALL SELECT 'title_over_120', count(*) FILTER (WHERE length(title) > 120) FROM m
  UNION ALL SELECT 'title_no_year', count(*) FILTER (
    WHERE NOT regexp_matches(trim(title), ' \\([0-9]{4}\\)$')) FROM m
)
SELECT "check", CAST(n_movies AS BIGINT) AS n_movies FROM checks"""

# Feed lines: distinct (file, line number, text); header and blank lines skipped.
FEED_LINES = """
feed_lines AS (
  SELECT DISTINCT file_name, line_no, line FROM rating_feed
),
fields AS (
  SELECT *, string_split(line, ',') AS f,
    regexp_replace(line, '^[ \\t]+|[ \\t]+$', '', 'g') AS trimmed FROM feed_lines
),
parsed AS (
  SELECT file_name, line_no, line, trimmed, len(f) AS n_fields,
    regexp_replace(f[1], '^[ \\t]+|[ \\t]+$', '', 'g') AS u,
    regexp_replace(f[2], '^[ \\t]+|[ \\t]+$', '', 'g') AS i,
    regexp_replace(f[3], '^[ \\t]+|[ \\t]+$', '', 'g') AS r,
    regexp_replace(f[4], '^[ \\t]+|[ \\t]+$', '', 'g') AS t
  FROM fields
),
typed AS (
  SELECT *,
    CASE WHEN regexp_matches(u, '^[+-]?[0-9]+$') THEN TRY_CAST(u AS BIGINT) END AS user_id,
    CASE WHEN regexp_matches(i, '^[+-]?[0-9]+$') THEN TRY_CAST(i AS BIGINT) END AS item_id,
    CASE WHEN regexp_matches(r, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') THEN TRY_CAST(r AS DOUBLE) END AS rating,
    CASE WHEN regexp_matches(t, '^[+-]?[0-9]+$') THEN TRY_CAST(t AS BIGINT) END AS ts
  FROM parsed WHERE trimmed <> '' AND trimmed <> 'userId,movieId,rating,timestamp'
),
checked AS (
  SELECT *, CASE
    WHEN n_fields <> 4 THEN 'field_count'
    WHEN user_id IS NULL THEN 'bad_user'
    WHEN item_id IS NULL THEN 'bad_item'
    WHEN rating IS NULL THEN 'bad_rating'
    WHEN NOT (rating >= 0.5 AND rating <= 5.0 AND floor(rating * 2) = rating * 2) THEN 'rating_range'
    WHEN ts IS NULL THEN 'bad_ts'
  END AS reason FROM typed
),
feed_valid AS (
  SELECT file_name, line_no, user_id, item_id, rating, ts FROM checked WHERE reason IS NULL
)"""

INGEST_RATING_FEED = "WITH " + FEED_LINES + """
SELECT * FROM feed_valid"""

RATING_FEED_REJECTS = "WITH " + FEED_LINES + """
SELECT file_name, line_no, line, reason FROM checked WHERE reason IS NOT NULL"""

RATINGS_UPSERT_FROM_FEED = "WITH " + USABLE_RATINGS + ", " + FEED_LINES + """,
both_sources AS (
  SELECT user_id, item_id, rating, ts FROM usable
  UNION ALL SELECT user_id, item_id, rating, ts FROM feed_valid
)
SELECT user_id, item_id, rating, ts FROM both_sources
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, rating DESC) = 1"""

FEED_OVERLAP_WITH_LOG = "WITH " + USABLE_RATINGS + ", " + FEED_LINES + """,
kinds AS (
  SELECT f.user_id, f.item_id, CASE
    WHEN EXISTS (SELECT 1 FROM usable u WHERE u.user_id = f.user_id AND u.item_id = f.item_id
                 AND u.rating = f.rating AND u.ts = f.ts) THEN 'copy'
    WHEN EXISTS (SELECT 1 FROM usable u WHERE u.user_id = f.user_id AND u.item_id = f.item_id) THEN 're_rating'
    ELSE 'new_pair' END AS kind
  FROM feed_valid f
),
names AS (SELECT unnest(['copy', 're_rating', 'new_pair']) AS kind)
SELECT n.kind, count(k.kind) AS n_rows, count(DISTINCT (k.user_id, k.item_id)) AS n_pairs
FROM names n LEFT JOIN kinds k USING (kind) GROUP BY n.kind"""

STREAM_ITEM_RATING_STATS = "WITH " + FEED_LINES + """
SELECT item_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM feed_valid GROUP BY item_id"""

STREAM_DAILY_VOLUME = "WITH " + FEED_LINES + """
SELECT DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day, count(*) AS n_ratings,
  count(DISTINCT user_id) AS n_users
FROM feed_valid GROUP BY 1"""

STREAM_DEDUP_FEED = "WITH " + FEED_LINES + """
SELECT DISTINCT user_id, item_id, rating, ts FROM feed_valid"""

STREAM_FILE_AUDIT = "WITH " + FEED_LINES + """,
statuses AS (
  SELECT p.file_name, p.line_no, CASE
    WHEN p.trimmed = '' OR p.trimmed = 'userId,movieId,rating,timestamp' THEN 'skip'
    WHEN c.reason IS NULL THEN 'valid' ELSE 'reject' END AS status
  FROM parsed p LEFT JOIN checked c USING (file_name, line_no, line)
),
delivered AS (SELECT file_name, count(*) AS delivered FROM rating_feed WHERE line_no = 1 GROUP BY file_name)
SELECT s.file_name, count(*) AS n_lines,
  count(*) FILTER (WHERE status = 'valid') AS n_valid,
  count(*) FILTER (WHERE status = 'reject') AS n_rejected,
  count(*) FILTER (WHERE status = 'skip') AS n_skipped,
  coalesce(any_value(d.delivered), 0) AS delivered
FROM statuses s LEFT JOIN delivered d USING (file_name) GROUP BY s.file_name"""

MOVIES_LIKED_TOGETHER = """
WITH latest AS (""" + LATEST_RATINGS + """),
users AS (SELECT count(DISTINCT user_id) AS n FROM latest),
likes AS (SELECT user_id, item_id FROM latest WHERE rating >= 4),
liked AS (SELECT item_id, count(*) AS n FROM likes GROUP BY item_id),
pairs AS (
  SELECT a.item_id, b.item_id AS other_item_id, count(*) AS n_both
  FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL
)
SELECT p.item_id, p.other_item_id, p.n_both, p.n_both / a.n AS confidence, p.n_both * u.n / (a.n * b.n) AS lift
FROM pairs p, users u, liked a, liked b
WHERE 100 * p.n_both >= u.n AND a.item_id = p.item_id AND b.item_id = p.other_item_id"""

# A user's genre is the one most above its share of all training rows; peers share it.
USER_COLD_START_RECOMMENDATIONS = "WITH " + TIME_SPLITS + """,
old_rows AS (SELECT user_id, item_id FROM train WHERE train_ratio = 0.8),
new_rows AS (
  SELECT user_id, item_id FROM test WHERE train_ratio = 0.8 AND user_id NOT IN (SELECT user_id FROM old_rows)
),
genres AS (SELECT item_id, unnest(string_split(genres, '|')) AS genre FROM movies),
listings AS (
  SELECT true AS known, user_id, genre, count(*) AS n FROM old_rows JOIN genres USING (item_id) GROUP BY ALL
  UNION ALL
  SELECT false, user_id, genre, count(*) FROM new_rows JOIN genres USING (item_id) GROUP BY ALL
),
overall AS (SELECT genre, sum(n) / (SELECT sum(n) FROM listings WHERE known) AS share FROM listings WHERE known GROUP BY genre),
excesses AS (
  SELECT known, user_id, genre, n / sum(n) OVER (PARTITION BY user_id) - coalesce(share, 0) AS excess
  FROM listings LEFT JOIN overall USING (genre)
),
favourites AS (
  SELECT known, user_id, min(genre) AS genre FROM (
    SELECT *, max(excess) OVER (PARTITION BY user_id) AS best FROM excesses)
  WHERE excess >= best - 1e-12 GROUP BY known, user_id
),
watched AS (SELECT DISTINCT user_id, item_id FROM old_rows WHERE item_id IN (SELECT item_id FROM movies)),
peers AS (
  SELECT n.user_id, f.genre, p.user_id AS peer
  FROM (SELECT DISTINCT user_id FROM new_rows) n LEFT JOIN favourites f USING (user_id),
       (SELECT u.user_id, g.genre FROM (SELECT DISTINCT user_id FROM old_rows) u LEFT JOIN favourites g USING (user_id)) p
  WHERE p.genre = f.genre OR f.genre IS NULL OR f.genre NOT IN (SELECT genre FROM favourites WHERE known)
),
counted AS (
  SELECT p.user_id, p.genre, w.item_id, count(*) AS n_raters FROM peers p JOIN watched w ON w.user_id = p.peer
  WHERE NOT EXISTS (SELECT 1 FROM new_rows r WHERE r.user_id = p.user_id AND r.item_id = w.item_id)
  GROUP BY ALL
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY n_raters DESC, item_id) AS INTEGER) AS rank,
  item_id, n_raters, genre
FROM counted QUALIFY rank <= 10"""

# How well the most-rated movies that a user has not rated foretell what they rate 4 or more.
POPULAR_LISTS_QUALITY = "WITH " + TIME_SPLITS + """,
seen AS (SELECT DISTINCT user_id, item_id FROM train WHERE train_ratio = 0.8),
popular AS (
  SELECT item_id, count(*) AS n FROM train WHERE train_ratio = 0.8 AND item_id IN (SELECT item_id FROM movies) GROUP BY item_id
),
lists AS (
  SELECT u.user_id, p.item_id, row_number() OVER (PARTITION BY u.user_id ORDER BY p.n DESC, p.item_id) AS place
  FROM (SELECT DISTINCT user_id FROM seen) u, popular p
  WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = u.user_id AND s.item_id = p.item_id)
  QUALIFY place <= 10
),
relevant AS (
  SELECT DISTINCT t.user_id, t.item_id FROM test t
  WHERE t.train_ratio = 0.8 AND t.rating >= 4 AND t.user_id IN (SELECT user_id FROM seen)
    AND t.item_id IN (SELECT item_id FROM popular)
    AND NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = t.user_id AND s.item_id = t.item_id)
),
per_user AS (
  SELECT r.user_id, count(*) AS wanted, count(place) AS hits, coalesce(sum(1 / log2(place + 1)), 0) AS gain
  FROM relevant r LEFT JOIN lists l USING (user_id, item_id) GROUP BY r.user_id
)
SELECT 'popular' AS recommender, count(*) AS n_users, avg(hits / 10) AS precision, avg(hits / wanted) AS recall,
  avg(gain / list_sum(list_transform(range(1, least(wanted, 10) + 1), lambda i: 1 / log2(i + 1)))) AS ndcg,
  (SELECT count(DISTINCT item_id) FROM lists) AS n_items
FROM per_user"""

RATINGS_CSV_ROUND_TRIP = "SELECT user_id, item_id, rating, ts FROM ratings"

MOVIES_CSV_ROUND_TRIP = "SELECT item_id, title, genres FROM movies"


def sql_statements() -> dict[str, str]:
    """Job name to the SQL statement of its result."""
    return {
        "temporal_splits": TEMPORAL_SPLITS,
        "split_fractions": SPLIT_FRACTIONS,
        "split_cutoffs": SPLIT_CUTOFFS,
        "train_prefix": TRAIN_PREFIX,
        "test_remainder": TEST_REMAINDER,
        "split_boundary": SPLIT_BOUNDARY,
        "scorable_test_rows": SCORABLE_TEST_ROWS,
        "cold_start_by_ratio": COLD_START_BY_RATIO,
        "mean_baseline_metrics": MEAN_BASELINE_METRICS,
        "chronological_order": CHRONOLOGICAL_ORDER,
        "preview_rows": PREVIEW_ROWS,
        "rating_count": RATING_COUNT,
        "distinct_ratings": DISTINCT_RATINGS,
        "latest_ratings": LATEST_RATINGS,
        "movie_genres": MOVIE_GENRES,
        "catalog_genre_counts": CATALOG_GENRE_COUNTS,
        "item_mean_ratings": ITEM_MEAN_RATINGS,
        "top_rated_items": TOP_RATED_ITEMS,
        "top_item_details": TOP_ITEM_DETAILS,
        "item_popularity_top": ITEM_POPULARITY_TOP,
        "genre_mean_ratings": GENRE_MEAN_RATINGS,
        "rating_distribution": RATING_DISTRIBUTION,
        "monthly_rating_volume": MONTHLY_RATING_VOLUME,
        "user_activity_summary": USER_ACTIVITY_SUMMARY,
        "top_raters": TOP_RATERS,
        "ratings_partitioned_export": RATINGS_PARTITIONED_EXPORT,
        "ratings_quality_report": RATINGS_QUALITY_REPORT,
        "catalog_quality_report": CATALOG_QUALITY_REPORT,
        "ingest_rating_feed": INGEST_RATING_FEED,
        "rating_feed_rejects": RATING_FEED_REJECTS,
        "ratings_upsert_from_feed": RATINGS_UPSERT_FROM_FEED,
        "feed_overlap_with_log": FEED_OVERLAP_WITH_LOG,
        "rating_feed_stream_ingest": INGEST_RATING_FEED,
        "stream_item_rating_stats": STREAM_ITEM_RATING_STATS,
        "stream_daily_volume": STREAM_DAILY_VOLUME,
        "stream_dedup_feed": STREAM_DEDUP_FEED,
        "stream_latest_rating_upsert": RATINGS_UPSERT_FROM_FEED,
        "stream_file_audit": STREAM_FILE_AUDIT,
        "ratings_csv_round_trip": RATINGS_CSV_ROUND_TRIP,
        "movies_csv_round_trip": MOVIES_CSV_ROUND_TRIP,
    }
