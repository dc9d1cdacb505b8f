"""DuckDB reference queries for `plans.history`."""

from starcast.plans.collaborative_sql import AVERAGED_RATINGS

BUILD_RATING_FILES = r"""
WITH ratings AS (
    FROM reviews
    WHERE isfinite(stars) AND posted_at IS NOT NULL AND user_id <> 'user_id'
      AND regexp_full_match(user_id, '[^,\r\n]+') AND regexp_full_match(business_id, '[^,\r\n]+')
    QUALIFY row_number() OVER (PARTITION BY user_id, business_id
                               ORDER BY posted_at DESC, stars DESC) = 1)
SELECT if(count(*) OVER (PARTITION BY user_id) > 1
          AND row_number() OVER (PARTITION BY user_id ORDER BY posted_at DESC, business_id) = 1,
          'val', 'train') AS dataset,
       user_id, business_id, stars
FROM ratings
"""

# Iteratively prune and recount until every remaining user and business has at least 10 ratings.
RATING_CORE_SUBSET = f"""
WITH RECURSIVE passes AS (
    SELECT user_id, business_id, rating AS stars, 10::BIGINT AS user_n, 10::BIGINT AS business_n,
           false AS settled
    FROM ({AVERAGED_RATINGS})
    UNION ALL
    SELECT *, min(least(user_n, business_n)) OVER () >= 10
    FROM (SELECT user_id, business_id, stars, count(*) OVER (PARTITION BY user_id) AS user_n,
                 count(*) OVER (PARTITION BY business_id) AS business_n
          FROM (FROM passes WHERE NOT settled AND least(user_n, business_n) >= 10)))
SELECT * EXCLUDE (settled) FROM passes WHERE settled
"""


def _prior_activity_sql(entity: str) -> str:
    prior_condition = f"e.{entity}_id = r.{entity}_id AND e.posted_at < r.posted_at"
    return f"""
       (SELECT count(*) FROM used e WHERE {prior_condition}) AS {entity}_reviews,
       (SELECT avg(stars) FROM used e WHERE {prior_condition}) AS {entity}_mean,
       (SELECT count(*) FROM tips e WHERE {prior_condition}) AS {entity}_tips"""


FEATURES_AS_OF = f"""
WITH used AS (
    SELECT review_id, user_id, business_id, posted_at, stars FROM reviews
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND isfinite(stars)
      AND posted_at IS NOT NULL)
SELECT * REPLACE (posted_at::TIMESTAMP AS posted_at), {_prior_activity_sql("user")}, {_prior_activity_sql("business")}
FROM used r
"""
