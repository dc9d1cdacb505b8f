"""DuckDB reference queries for `plans.features`."""

from itertools import combinations

from starcast.plans.profiles_sql import (
    BUSINESS_ATTRIBUTES,
    BUSINESS_FEATURES,
    BUSINESS_ID_INDEX,
    BUSINESS_OPEN_DAYS,
    USER_ATTRIBUTES,
    USER_FEATURES,
    USER_RATING_VARIANCE,
    finite,
    scaled,
)

_FEATURES = [f"f{i}" for i in range(10)]
FEATURE_LIST = ", ".join(_FEATURES)

RATINGS_WITHOUT_HEADERS = f"""
SELECT dataset, file_pos, user_id, business_id, {finite("stars")} AS stars
FROM (SELECT 'train' AS dataset, * FROM train_ratings UNION ALL SELECT 'val', * FROM val_ratings)
WHERE user_id IS DISTINCT FROM 'user_id'
"""

SCALED_BUSINESS_ATTRIBUTES = f"""
SELECT business_id, {scaled("stars")} AS f1, {scaled("review_count")} AS f2
FROM ({BUSINESS_ATTRIBUTES})
"""

FEATURES_BUSINESS = f"""
SELECT r.*, f1, f2, f1 + f2 IS NOT NULL AS complete
FROM ({RATINGS_WITHOUT_HEADERS}) r LEFT JOIN ({SCALED_BUSINESS_ATTRIBUTES}) USING (business_id)
"""

FEATURES_FULL = f"""
SELECT r.*, {FEATURE_LIST}, {" + ".join(_FEATURES)} IS NOT NULL AS complete
FROM ({RATINGS_WITHOUT_HEADERS}) r
LEFT JOIN ({USER_FEATURES}) USING (user_id)
LEFT JOIN ({BUSINESS_FEATURES}) USING (business_id)
"""

FEATURES_EXTENDED = f"""
SELECT r.* EXCLUDE (complete), i.scaled AS f_index, d.scaled AS f_open_days, v.scaled AS f_variance
FROM ({FEATURES_FULL}) r
LEFT JOIN ({BUSINESS_ID_INDEX}) i ON i.business_id = r.business_id
LEFT JOIN ({BUSINESS_OPEN_DAYS}) d ON d.business_id = r.business_id
LEFT JOIN ({USER_RATING_VARIANCE}) v ON v.user_id = r.user_id
"""

_FILLED = ", ".join(
    f"coalesce({f}, (SELECT avg({f}) FROM profiles), 0) AS {f}" for f in _FEATURES
)

FEATURES_MEAN_FILLED = f"""
WITH profiles AS (FROM ({USER_FEATURES}) UNION ALL BY NAME FROM ({BUSINESS_FEATURES}))
SELECT dataset, file_pos, user_id, business_id, stars, {_FILLED}, n_filled
FROM (SELECT *, (10 - list_count([{FEATURE_LIST}]))::INTEGER AS n_filled FROM ({FEATURES_FULL}))
"""

UNSCORABLE_PAIRS = f"""
SELECT dataset, file_pos, r.user_id, r.business_id,
       CASE WHEN r.user_id IS NULL OR r.business_id IS NULL THEN 'null_id'
            WHEN u.user_id IS NULL THEN 'unknown_user'
            WHEN b.business_id IS NULL THEN 'unknown_business'
            WHEN f8 IS NULL THEN 'no_review'
            ELSE 'null_attribute' END AS reason
FROM ({FEATURES_FULL}) r
LEFT JOIN ({USER_ATTRIBUTES}) u ON u.user_id = r.user_id
LEFT JOIN ({BUSINESS_ATTRIBUTES}) b ON b.business_id = r.business_id
WHERE NOT complete
"""

FEATURE_CORRELATIONS = f"""
WITH examples AS MATERIALIZED (
    FROM ({FEATURES_FULL}) WHERE dataset = 'train' AND complete AND stars IS NOT NULL)
""" + " UNION ALL ".join(
    f"""SELECT '{a}' AS variable_a, '{b}' AS variable_b, count(*) AS n,
               CASE WHEN min({a}) < max({a}) AND min({b}) < max({b})
                    THEN round(corr({a}, {b}), 9) END AS correlation
        FROM examples""" for a, b in combinations([*_FEATURES, "stars"], 2)
)

FEATURE_HISTOGRAMS = f"""
WITH binned AS (
    SELECT dataset, stars, feature, least(floor(round(10 * value, 9)), 9)::INTEGER AS bin
    FROM (UNPIVOT (FROM ({FEATURES_FULL}) WHERE complete)
          ON {FEATURE_LIST} INTO NAME feature VALUE value))
SELECT feature, bin, count(*) FILTER (dataset = 'train') AS n_train,
       count(*) FILTER (dataset = 'val') AS n_val,
       avg(stars) FILTER (dataset = 'train') AS mean_stars
FROM (SELECT 'f' || (i // 10) AS feature, (i % 10)::INTEGER AS bin FROM range(100) cells(i))
LEFT JOIN binned USING (feature, bin)
GROUP BY feature, bin
"""
