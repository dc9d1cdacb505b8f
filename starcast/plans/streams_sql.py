"""DuckDB SQL queries that reproduce the final results of `plans.streams`."""

from starcast.plans.collaborative_sql import PREDICT_RATINGS_ITEM_CF
from starcast.plans.deliveries_sql import DELIVERY_QUARANTINE, IS_RATING_HEADER
from starcast.plans.profiles_sql import (
    BUSINESS_ACTIVITY_COUNTS,
    BUSINESS_ATTRIBUTES,
    LATEST_USER_LINES,
    USER_ATTRIBUTES,
    scaled,
)
from starcast.plans.words_sql import word_count_sql

STREAM_DELIVERY_INGEST = f"""
SELECT entity, count(*) FILTER (reason IS NULL AND NOT {IS_RATING_HEADER}) AS n_accepted,
       count(*) FILTER ({IS_RATING_HEADER}) AS n_headers, count(reason) AS n_rejected
FROM delivery_lines
LEFT JOIN (SELECT file_pos, reason FROM ({DELIVERY_QUARANTINE})) USING (file_pos)
GROUP BY entity
"""

STREAM_USER_UPSERT = LATEST_USER_LINES

STREAM_BUSINESS_ACTIVITY = f"""
SELECT business_id, n_photos, n_tips, {scaled("n_photos")} AS f3, {scaled("n_tips")} AS f7
FROM ({BUSINESS_ACTIVITY_COUNTS})
"""

STREAM_BUSINESS_RATING_MEANS = """
SELECT business_id, sum(n)::BIGINT AS n_rows, count(*) AS n_users, avg(rating) AS mean_stars
FROM (SELECT business_id, count(*) AS n, avg(stars) AS rating FROM train_ratings
      WHERE user_id <> 'user_id' AND business_id IS NOT NULL AND isfinite(stars)
      GROUP BY user_id, business_id)
GROUP BY business_id
"""

STREAM_MONTHLY_ERROR = f"""
SELECT date_trunc('month', make_timestamp(epoch_us(posted_at)))::DATE AS month_start,
       count(*) AS n_reviews, count(average_stars + b.stars) AS n_scored,
       sqrt(avg(((average_stars + b.stars) / 2 - r.stars) ** 2)) AS rmse
FROM reviews r
LEFT JOIN ({USER_ATTRIBUTES}) USING (user_id)
LEFT JOIN ({BUSINESS_ATTRIBUTES}) b USING (business_id)
WHERE posted_at IS NOT NULL AND isfinite(r.stars)
GROUP BY month_start
"""

STREAM_WORD_COUNT = word_count_sql("tips")

STREAM_SCORE_ITEM_CF = (
    f"SELECT * EXCLUDE (n_neighbours) FROM ({PREDICT_RATINGS_ITEM_CF})"
)
