"""DuckDB SQL equivalents of the queries in `plans.profiles`."""


def scaled(column: str) -> str:
    """Return a SQL expression that min-max scales a column over all rows of its query."""
    min_expr = f"min({column}::DOUBLE) OVER ()"
    max_expr = f"max({column}::DOUBLE) OVER ()"
    return (
        f"CASE WHEN {column} IS NULL THEN NULL WHEN {max_expr} = {min_expr} THEN 0.0::DOUBLE"
        f" ELSE ({column}::DOUBLE - {min_expr}) / ({max_expr} - {min_expr}) END"
    )


def finite(column: str) -> str:
    """Return a SQL expression that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({column}) THEN {column} END"


def latest_rows_sql(table: str, key: str) -> str:
    """Return a subquery that selects the latest row per key by `file_pos`."""
    return (
        f"(SELECT * FROM {table}"
        f" QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY file_pos DESC) = 1)"
    )


BUSINESS_ATTRIBUTES = f"""
SELECT business_id, {finite("stars")} AS stars, review_count,
       count(*) OVER (PARTITION BY business_id) AS n_versions
FROM business_profiles
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY file_pos DESC) = 1
"""

LATEST_USER_LINES = f"""
SELECT user_id, file_pos, {finite("average_stars")} AS average_stars, review_count,
       TRY_CAST(useful::HUGEINT + funny + cool AS BIGINT) AS votes,
       CASE WHEN regexp_full_match(yelping_since[:4], '[0-9]{{4}}')
            THEN yelping_since[:4]::INTEGER END AS join_year
FROM {latest_rows_sql("user_profiles", "user_id")}
"""

USER_ATTRIBUTES = f"SELECT * EXCLUDE (file_pos) FROM ({LATEST_USER_LINES})"

BUSINESS_ACTIVITY_COUNTS = f"""
SELECT b.business_id,
       (SELECT count(*) FROM photos p WHERE p.business_id = b.business_id) AS n_photos,
       (SELECT count(*) FROM tips t WHERE t.business_id = b.business_id) AS n_tips,
       coalesce(cardinality(c.time), 0)::INTEGER AS checkin_slots
FROM (SELECT DISTINCT business_id FROM business_profiles) b
LEFT JOIN {latest_rows_sql("checkins", "business_id")} c ON c.business_id = b.business_id
"""

TIPS_PER_USER = """
SELECT user_id, (SELECT count(*) FROM tips t WHERE t.user_id = authors.user_id) AS n_tips
FROM (SELECT DISTINCT user_id FROM reviews WHERE user_id IS NOT NULL) authors
"""

BUSINESS_OPEN_DAYS = f"""
SELECT business_id, open_days, {scaled("open_days")} AS scaled
FROM (SELECT business_id, coalesce(cardinality(hours), 0)::INTEGER AS open_days
      FROM {latest_rows_sql("business_profiles", "business_id")})
"""

USER_RATING_VARIANCE = f"""
SELECT user_id, n, variance, {scaled("variance")} AS scaled
FROM (SELECT user_id, count(stars) AS n,
             CASE WHEN n >= 2 THEN sum((stars - average_stars) ** 2) / (n - 1) END AS variance
      FROM (SELECT user_id, {finite("stars")} AS stars FROM reviews WHERE user_id IS NOT NULL)
      LEFT JOIN ({USER_ATTRIBUTES}) USING (user_id)
      GROUP BY user_id)
"""

BUSINESS_ID_INDEX = f"""
SELECT business_id, idx, {scaled("idx")} AS scaled
FROM (SELECT business_id, row_number() OVER (ORDER BY business_id) - 1 AS idx
      FROM (SELECT DISTINCT business_id FROM business_profiles))
"""

# Each entry is (feature, source CTE, source column).
_FEATURE_SOURCES = [
    ("f0", "users", "average_stars"),
    ("f1", "businesses", "stars"),
    ("f2", "businesses", "review_count"),
    ("f3", "activity", "n_photos"),
    ("f4", "users", "votes"),
    ("f5", "users", "review_count"),
    ("f6", "users", "join_year"),
    ("f7", "activity", "n_tips"),
    ("f8", "author_tips", "n_tips"),
    ("f9", "activity", "checkin_slots"),
]

FEATURE_RANGES = f"""
WITH users AS ({USER_ATTRIBUTES}), businesses AS ({BUSINESS_ATTRIBUTES}),
     activity AS ({BUSINESS_ACTIVITY_COUNTS}), author_tips AS ({TIPS_PER_USER})
""" + " UNION ALL ".join(
    f"""SELECT '{feature}' AS feature, count({column}) AS n, min({column})::DOUBLE AS min_value,
               max({column})::DOUBLE AS max_value, max_value - min_value AS value_range
        FROM {source_cte}"""
    for feature, source_cte, column in _FEATURE_SOURCES
)

BUSINESS_FEATURES = f"""
SELECT business_id, {scaled("stars")} AS f1, {scaled("review_count")} AS f2,
       {scaled("n_photos")} AS f3, {scaled("n_tips")} AS f7, {scaled("checkin_slots")} AS f9
FROM ({BUSINESS_ATTRIBUTES}) JOIN ({BUSINESS_ACTIVITY_COUNTS}) USING (business_id)
"""

USER_FEATURES = f"""
SELECT user_id, {scaled("average_stars")} AS f0, {scaled("votes")} AS f4,
       {scaled("review_count")} AS f5, {scaled("join_year")} AS f6, f8
FROM ({USER_ATTRIBUTES})
LEFT JOIN (SELECT user_id, {scaled("n_tips")} AS f8 FROM ({TIPS_PER_USER})) USING (user_id)
"""


def _orphan_audit_sql(table: str, key: str, parent_table: str) -> str:
    return f"""(
    WITH lost AS (SELECT {key} AS id, count(*) AS n
                  FROM {table} ANTI JOIN {parent_table} USING ({key})
                  WHERE {key} IS NOT NULL GROUP BY {key})
    SELECT '{table}.{key}' AS link, count(*) AS n_rows, count(*) - count({key}) AS n_null,
           (SELECT coalesce(sum(n), 0)::BIGINT FROM lost) AS n_orphan,
           (SELECT count(*) FROM lost) AS n_orphan_ids,
           (SELECT id FROM lost ORDER BY n DESC, id LIMIT 1) AS top_orphan_id,
           (SELECT coalesce(max(n), 0) FROM lost) AS top_orphan_rows
    FROM {table})"""


ORPHAN_ACTIVITY_AUDIT = " UNION ALL ".join(
    [
        _orphan_audit_sql("photos", "business_id", "business_profiles"),
        _orphan_audit_sql("tips", "business_id", "business_profiles"),
        _orphan_audit_sql("checkins", "business_id", "business_profiles"),
        _orphan_audit_sql("tips", "user_id", "reviews"),
    ]
)
