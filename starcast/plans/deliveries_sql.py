"""DuckDB reference queries for `plans.deliveries`."""

from starcast.plans.collaborative_sql import ITEM_SIMILARITY
from starcast.plans.matrices_sql import decimal
from starcast.plans.profiles_sql import (
    BUSINESS_ATTRIBUTES,
    BUSINESS_FEATURES,
    USER_ATTRIBUTES,
    USER_FEATURES,
    finite,
)

_RECORDS = """
(SELECT *, CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END
           AS record
 FROM delivery_lines)
"""


def _json_type(field: str) -> str:
    return f"coalesce(json_type(record, '$.{field}'), 'NULL')"


def _json_string(field: str) -> str:
    return f"CASE WHEN {_json_type(field)} = 'VARCHAR' THEN record ->> '$.{field}' END AS {field}"


def _json_number(
    field: str,
    json_types: str = "'BIGINT', 'UBIGINT', 'DOUBLE'",
    cast_type: str = "DOUBLE",
) -> str:
    cast_expr = f"TRY_CAST(record ->> '$.{field}' AS {cast_type})"
    return f"CASE WHEN {_json_type(field)} IN ({json_types}) THEN {cast_expr} END AS {field}"


def _json_integer(field: str) -> str:
    return _json_number(field, "'BIGINT', 'UBIGINT'", "BIGINT")


def _json_key_count(field: str) -> str:
    count_expr = f"len(json_keys(record, '$.{field}'))"
    return f"(CASE {_json_type(field)} WHEN 'NULL' THEN 0 WHEN 'OBJECT' THEN {count_expr} END)::INTEGER"


LOAD_BUSINESS_JSON = f"""
FROM (SELECT file_pos, {_json_string("business_id")}, {_json_number("stars")}, {_json_integer("review_count")},
             {_json_key_count("hours")} AS open_days
      FROM {_RECORDS} WHERE entity = 'business')
WHERE COLUMNS(*) IS NOT NULL
"""

LOAD_USER_JSON = f"""
FROM (SELECT file_pos, {_json_string("user_id")}, {_json_number("average_stars")}, {_json_integer("review_count")},
             {_json_integer("useful")}, {_json_integer("funny")}, {_json_integer("cool")},
             {_json_string("yelping_since")}
      FROM {_RECORDS} WHERE entity = 'user')
WHERE COLUMNS(*) IS NOT NULL
"""

LOAD_ACTIVITY_JSON = f"""
FROM (SELECT file_pos, entity, {_json_string("user_id")}, {_json_string("business_id")}, {_json_number("stars")},
             CASE WHEN entity = 'checkin' THEN {_json_key_count("time")} END AS slots
      FROM {_RECORDS})
WHERE CASE entity WHEN 'review' THEN user_id IS NOT NULL
                  WHEN 'photo' THEN business_id IS NOT NULL
                  WHEN 'tip' THEN user_id IS NOT NULL AND business_id IS NOT NULL
                  WHEN 'checkin' THEN business_id IS NOT NULL AND slots IS NOT NULL END
"""

LOAD_RATINGS_CSV = f"""
SELECT file_pos, row_number() OVER (ORDER BY file_pos) AS row_no, user_id, business_id, stars
FROM (SELECT file_pos, split_part(line, ',', 1) AS user_id, split_part(line, ',', 2) AS business_id,
             split_part(line, ',', 3) AS third, {decimal("third")} AS stars
      FROM delivery_lines WHERE entity = 'rating')
WHERE user_id NOT IN ('user_id', '') AND business_id <> '' AND (third = '' OR stars IS NOT NULL)
"""

IS_RATING_HEADER = "(entity = 'rating' AND split_part(line, ',', 1) = 'user_id')"


def _any_missing(fields: str) -> str:
    return f"'NULL' IN ({', '.join(map(_json_type, fields.split()))})"


DELIVERY_QUARANTINE = f"""
SELECT file_pos, entity, line,
       CASE WHEN entity NOT IN ('business', 'user', 'review', 'photo', 'tip', 'checkin', 'rating')
            THEN 'unknown_entity'
            WHEN regexp_full_match(line, ' *') THEN 'blank'
            WHEN entity <> 'rating' AND record IS NULL THEN 'malformed'
            WHEN CASE entity
                 WHEN 'business' THEN {_any_missing("business_id stars review_count")}
                 WHEN 'user' THEN
                      {_any_missing("user_id average_stars review_count useful funny cool")}
                      OR {_any_missing("yelping_since")}
                 WHEN 'review' THEN {_any_missing("user_id")}
                 WHEN 'tip' THEN {_any_missing("user_id business_id")}
                 WHEN 'rating' THEN '' IN (split_part(line, ',', 1), split_part(line, ',', 2))
                 ELSE {_any_missing("business_id")} END
            THEN 'missing_field'
            ELSE 'bad_value' END AS reason
FROM {_RECORDS}
ANTI JOIN (SELECT file_pos FROM ({LOAD_BUSINESS_JSON})
           UNION ALL SELECT file_pos FROM ({LOAD_USER_JSON})
           UNION ALL SELECT file_pos FROM ({LOAD_ACTIVITY_JSON})
           UNION ALL SELECT file_pos FROM ({LOAD_RATINGS_CSV})) USING (file_pos)
WHERE NOT {IS_RATING_HEADER}
"""


def _upsert_sql(
    attributes_sql: str, table: str, source_sql: str, key: str, columns: list[str]
) -> str:
    """Build SQL to upsert source attributes into `table`, preserving non-finite source stars."""
    raw_attributes_sql = attributes_sql.replace(finite(columns[0]), columns[0])
    merged_columns = ", ".join(
        f"if(b.{key} IS NULL, a.{c}, b.{c}) AS {c}" for c in columns
    )
    unchanged_condition = " AND ".join(
        f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in columns
    )
    return f"""
    SELECT {key}, {merged_columns},
           CASE WHEN a.{key} IS NULL THEN 'inserted' WHEN b.{key} IS NULL THEN 'kept'
                WHEN {unchanged_condition} THEN 'unchanged' ELSE 'updated' END AS action
    FROM ({attributes_sql}) a FULL JOIN (WITH {table} AS ({source_sql}) {raw_attributes_sql}) b USING ({key})"""


MERGE_BUSINESS_DELIVERY = _upsert_sql(
    BUSINESS_ATTRIBUTES,
    "business_profiles",
    LOAD_BUSINESS_JSON,
    "business_id",
    ["stars", "review_count"],
)

MERGE_USER_DELIVERY = _upsert_sql(
    USER_ATTRIBUTES,
    "user_profiles",
    LOAD_USER_JSON,
    "user_id",
    ["average_stars", "review_count", "votes", "join_year"],
)


def _with_appended_rows(query: str, **sources: str) -> str:
    """Wrap `query` in CTEs that append source rows after each named table's existing rows."""
    ctes = ", ".join(
        f"""{table} AS (FROM main.{table} UNION ALL BY NAME
                        SELECT * REPLACE (file_pos + (1::HUGEINT << 64) AS file_pos)
                        FROM ({source_sql}))""" for table, source_sql in sources.items()
    )
    return f"WITH {ctes} FROM ({query})"


def _activity_sql(entity: str) -> str:
    slot_names = "range(slots)::VARCHAR[]"
    return f"""SELECT *, map({slot_names}, {slot_names}) AS time
               FROM ({LOAD_ACTIVITY_JSON}) WHERE entity = '{entity}'"""


REFRESH_BUSINESS_FEATURES = _with_appended_rows(
    BUSINESS_FEATURES,
    business_profiles=LOAD_BUSINESS_JSON,
    photos=_activity_sql("photo"),
    tips=_activity_sql("tip"),
    checkins=_activity_sql("checkin"),
)

REFRESH_USER_FEATURES = _with_appended_rows(
    USER_FEATURES,
    user_profiles=LOAD_USER_JSON,
    reviews=_activity_sql("review"),
    tips=_activity_sql("tip"),
)

REFRESH_ITEM_SIMILARITY = f"""
SELECT a.*, b.similarity AS previous_similarity
FROM ({_with_appended_rows(ITEM_SIMILARITY, train_ratings=LOAD_RATINGS_CSV)}) a
LEFT JOIN ({ITEM_SIMILARITY}) b USING (business_a, business_b)
"""
