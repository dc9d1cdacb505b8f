"""DuckDB SQL equivalents of the queries in `plans.predictions`."""

from starcast.plans.collaborative_sql import AVERAGED_RATINGS, VALIDATION_PAIRS
from starcast.plans.profiles_sql import BUSINESS_ATTRIBUTES, USER_ATTRIBUTES

BASELINE_RMSE = f"""
WITH judged AS (
    SELECT v.stars, (SELECT avg(rating) FROM ({AVERAGED_RATINGS})) AS global_mean,
           average_stars AS user_average, b.stars AS business_stars,
           (average_stars + b.stars) / 2 AS profile_mean
    FROM ({VALIDATION_PAIRS}) v
    JOIN ({USER_ATTRIBUTES}) USING (user_id)
    JOIN ({BUSINESS_ATTRIBUTES}) b USING (business_id)
    WHERE v.stars + average_stars + b.stars IS NOT NULL)
""" + " UNION ALL ".join(
    f"""SELECT '{baseline}' AS predictor, count(*) AS n, sqrt(avg(({baseline} - stars) ** 2)) AS rmse,
               avg(abs({baseline} - stars)) AS mae
        FROM judged"""
    for baseline in ("global_mean", "user_average", "business_stars", "profile_mean")
)
