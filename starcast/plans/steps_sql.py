"""DuckDB SQL equivalents of the queries in `plans.steps`."""

from starcast.plans import features_sql
from starcast.plans.collaborative_sql import PREDICT_RATINGS_ITEM_CF, VALIDATION_PAIRS
from starcast.plans.matrices_sql import LOAD_FEATURE_MATRIX
from starcast.plans.profiles_sql import (
    BUSINESS_ACTIVITY_COUNTS,
    BUSINESS_ATTRIBUTES,
    USER_ATTRIBUTES,
    scaled,
)

RATINGS_WITHOUT_HEADERS = features_sql.RATINGS_WITHOUT_HEADERS

SCALED_BUSINESS_ATTRIBUTES = features_sql.SCALED_BUSINESS_ATTRIBUTES

LAST_RATING_PER_PAIR = f"""
SELECT user_id, business_id, file_pos, stars FROM ({RATINGS_WITHOUT_HEADERS})
WHERE dataset = 'train' AND user_id IS NOT NULL AND business_id IS NOT NULL
QUALIFY file_pos = max(file_pos) OVER (PARTITION BY user_id, business_id)
"""

BUSINESS_IDS = "SELECT DISTINCT business_id FROM business_profiles"

PROFILE_STARS = f"""
SELECT 'business' AS entity, business_id AS entity_id, stars, review_count
FROM ({BUSINESS_ATTRIBUTES})
UNION ALL SELECT 'user', user_id, average_stars, review_count FROM ({USER_ATTRIBUTES})
"""

USER_VOTE_TOTAL = f"SELECT user_id, votes FROM ({USER_ATTRIBUTES})"

USER_JOIN_YEAR = f"SELECT user_id, join_year FROM ({USER_ATTRIBUTES})"

PHOTOS_PER_BUSINESS = f"SELECT business_id, n_photos FROM ({BUSINESS_ACTIVITY_COUNTS})"

TIPS_PER_BUSINESS = f"SELECT business_id, n_tips FROM ({BUSINESS_ACTIVITY_COUNTS})"

CHECKIN_SLOTS = f"SELECT business_id, checkin_slots FROM ({BUSINESS_ACTIVITY_COUNTS})"

ACTIVITY_PER_USER = """
SELECT user_id, (SELECT count(*) FROM reviews r WHERE r.user_id = u.user_id) AS n_reviews,
       (SELECT count(*) FROM tips t WHERE t.user_id = u.user_id) AS n_tips
FROM (SELECT DISTINCT user_id FROM user_profiles) u
"""

USER_ID_INDEX = """
SELECT DISTINCT user_id, dense_rank() OVER (ORDER BY user_id) - 1 AS idx FROM user_profiles
"""

SCALED_USER_ID_INDEX = (
    f"SELECT user_id, {scaled('idx')} AS scaled FROM ({USER_ID_INDEX})"
)

MATRIX_RANGES = f"""
WITH matrix AS MATERIALIZED (FROM ({LOAD_FEATURE_MATRIX}) WHERE dataset = 'train')
""" + " UNION ALL ".join(
    f"""SELECT 'f{i}' AS feature, count(f{i}) AS n, min(f{i}) AS min_value, max(f{i}) AS max_value,
               max_value - min_value AS value_range
        FROM matrix"""
    for i in range(10)
)

KEYED_TEST_MATRIX = f"""
FROM (SELECT row_number() OVER (ORDER BY file_pos) AS row_no, user_id, business_id
      FROM ({VALIDATION_PAIRS}))
FULL JOIN (SELECT * EXCLUDE (dataset) FROM ({LOAD_FEATURE_MATRIX}) WHERE dataset = 'test')
     USING (row_no)
"""

PAIRS_WITH_PROFILE_STARS = f"""
SELECT v.*, average_stars AS user_average, b.stars AS business_stars,
       (average_stars + b.stars) / 2 AS prediction
FROM ({VALIDATION_PAIRS}) v
LEFT JOIN ({USER_ATTRIBUTES}) USING (user_id)
LEFT JOIN ({BUSINESS_ATTRIBUTES}) b USING (business_id)
"""

PROFILE_MEAN_RMSE = f"""
SELECT count(prediction - stars) AS n, sqrt(avg((prediction - stars) ** 2)) AS rmse
FROM ({PAIRS_WITH_PROFILE_STARS})
"""

ITEM_PREDICTIONS = f"""
SELECT v.*, prediction, n_neighbours, basis
FROM ({VALIDATION_PAIRS}) v JOIN ({PREDICT_RATINGS_ITEM_CF}) USING (file_pos)
"""
