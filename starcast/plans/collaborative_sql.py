"""Brute-force DuckDB reference queries for `plans.collaborative`."""

from itertools import product

from starcast.plans.profiles_sql import finite, latest_rows_sql

VALIDATION_PAIRS = f"""
SELECT file_pos, user_id, business_id, {finite("stars")} AS stars
FROM val_ratings WHERE user_id IS DISTINCT FROM 'user_id'
"""

AVERAGED_RATINGS = """
SELECT user_id, business_id, avg(stars) AS rating FROM train_ratings
WHERE user_id <> 'user_id' AND business_id IS NOT NULL AND isfinite(stars)
GROUP BY user_id, business_id
"""

RATING_MEANS = f"""
WITH ratings AS ({AVERAGED_RATINGS})
SELECT 'business' AS kind, business_id AS entity_id, count(*) AS n, avg(rating) AS mean_stars
FROM ratings GROUP BY business_id
UNION ALL SELECT 'user', user_id, count(*), avg(rating) FROM ratings GROUP BY user_id
UNION ALL SELECT 'global', '', count(*), avg(rating) FROM ratings
"""

RATING_DEGREE_PROFILE = f"""
SELECT kind, (2 ** floor(log2(n)))::BIGINT AS degree_from, count(*) AS n_ids, max(n) AS max_degree,
       sum(n)::BIGINT AS n_ratings, sum(n * (n - 1) // 2)::BIGINT AS n_pairs
FROM ({RATING_MEANS}) WHERE kind <> 'global'
GROUP BY ALL
"""

ITEM_SIMILARITY = f"""
WITH averaged AS ({AVERAGED_RATINGS})
SELECT a.business_id AS business_a, b.business_id AS business_b, count(*) AS n_common,
       round(corr(a.rating, b.rating), 9) AS similarity
FROM averaged a JOIN averaged b ON a.user_id = b.user_id AND a.business_id < b.business_id
GROUP BY ALL
HAVING count(*) >= 3 AND min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating)
"""

_MODEL_CTES = f"""
ratings AS ({AVERAGED_RATINGS}),
means AS (SELECT business_id, avg(rating) AS mean FROM ratings GROUP BY ALL),
users AS (SELECT user_id, count(*) AS user_n, avg(rating) AS user_mean FROM ratings GROUP BY ALL),
links AS (SELECT unnest([business_a, business_b]) AS business_id,
                 unnest([business_b, business_a]) AS neighbour_id, n_common, similarity
          FROM ({ITEM_SIMILARITY}) WHERE similarity > 0),
lists AS (SELECT business_id,
                 row_number() OVER (PARTITION BY business_id
                                    ORDER BY similarity DESC, neighbour_id)::INTEGER AS rank_no,
                 neighbour_id, n_common, similarity
          FROM links QUALIFY rank_no <= 20),
pairs AS ({VALIDATION_PAIRS}),
also_rated AS MATERIALIZED (
    SELECT file_pos, p.business_id, r.business_id AS neighbour_id, rating, mean AS neighbour_mean
    FROM pairs p JOIN ratings r USING (user_id) JOIN means m ON m.business_id = r.business_id),
neighbours AS MATERIALIZED (FROM also_rated JOIN links USING (business_id, neighbour_id))
"""

ITEM_NEIGHBOURS = f"WITH {_MODEL_CTES} FROM lists"


def _evidence_sql(k: int, min_common: int) -> str:
    return f"""
    SELECT *, similarity / sum(similarity) OVER (PARTITION BY file_pos) AS weight
    FROM (SELECT file_pos,
                 row_number() OVER (PARTITION BY file_pos
                                    ORDER BY similarity DESC, neighbour_id)::INTEGER AS rank_no,
                 neighbour_id, similarity, rating, neighbour_mean
          FROM neighbours
          WHERE n_common >= {min_common}
          QUALIFY rank_no <= {k})"""


def _predictions_sql(k: int = 20, min_common: int = 3) -> str:
    return f"""
    SELECT file_pos, user_id, business_id, stars, coalesce(user_n, 0) AS history,
           coalesce(mean + moved, mean, user_mean, (SELECT avg(rating) FROM ratings)) AS prediction,
           coalesce(kept, 0)::INTEGER AS n_neighbours,
           CASE WHEN kept > 0 THEN 'neighbours' WHEN mean IS NOT NULL THEN 'business_mean'
                WHEN user_mean IS NOT NULL THEN 'user_mean' ELSE 'global_mean' END AS basis
    FROM pairs
    LEFT JOIN (SELECT file_pos, count(*) AS kept, sum(weight * (rating - neighbour_mean)) AS moved
               FROM ({_evidence_sql(k, min_common)}) GROUP BY file_pos) USING (file_pos)
    LEFT JOIN means USING (business_id)
    LEFT JOIN users USING (user_id)"""


ITEM_CF_EVIDENCE = f"WITH {_MODEL_CTES} {_evidence_sql(20, 3)}"

PREDICT_RATINGS_ITEM_CF = (
    f"WITH {_MODEL_CTES} SELECT * EXCLUDE (stars, history) FROM ({_predictions_sql()})"
)

ITEM_CF_PARAMETER_SWEEP = f"WITH {_MODEL_CTES}" + " UNION ALL ".join(
    f"""SELECT {k} AS k, {min_common} AS min_common, count(*) AS n,
               count(*) FILTER (n_neighbours > 0) AS n_covered,
               sqrt(avg((prediction - stars) ** 2)) AS rmse
        FROM ({_predictions_sql(k, min_common)}) WHERE prediction - stars IS NOT NULL"""
    for k, min_common in product((5, 10, 20, 50), (3, 5, 10))
)

_ERROR_CTES = f"""
{_MODEL_CTES},
judged AS (SELECT *, prediction - stars AS miss FROM ({_predictions_sql()}) WHERE miss IS NOT NULL)
"""

PREDICTION_ERROR_BANDS = f"""
WITH {_ERROR_CTES}
SELECT band::INTEGER AS band, count(miss) AS n, count(*) FILTER (round(miss, 9) > 0) AS n_over,
       count(*) FILTER (round(miss, 9) < 0) AS n_under,
       count(miss) / nullif((SELECT count(*) FROM judged), 0) AS share
FROM range(5) bands(band) LEFT JOIN judged ON band = least(floor(abs(round(miss, 9))), 4)
GROUP BY band
"""

ERROR_BY_USER_HISTORY = f"""
WITH {_ERROR_CTES}
SELECT list_max([step FOR step IN [0, 1, 5, 20, 100] IF step <= history]) AS history_from, basis,
       count(*) AS n, count(DISTINCT user_id) AS n_users, sqrt(avg(miss * miss)) AS rmse
FROM judged GROUP BY ALL
"""

WORST_PREDICTED_BUSINESSES = f"""
WITH {_ERROR_CTES}
SELECT row_number() OVER (ORDER BY round(squared_error, 6) DESC, business_id)::INTEGER AS rank_no,
       business_id, name, n, squared_error, sqrt(squared_error / n) AS rmse
FROM (SELECT business_id, count(*) AS n, sum(miss * miss) AS squared_error
      FROM judged WHERE business_id IS NOT NULL GROUP BY business_id)
LEFT JOIN {latest_rows_sql("business_profiles", "business_id")} USING (business_id)
QUALIFY rank_no <= 100
"""

SUGGESTION_CANDIDATES = f"""
WITH {_MODEL_CTES}
SELECT r.user_id, neighbour_id AS business_id, count(*) AS n_sources,
       target.mean + sum(similarity * (rating - source.mean)) / sum(similarity) AS score
FROM ratings r
JOIN lists USING (business_id)
JOIN means source USING (business_id)
JOIN means target ON target.business_id = neighbour_id
ANTI JOIN (SELECT user_id, business_id AS neighbour_id FROM ratings) USING (user_id, neighbour_id)
GROUP BY r.user_id, neighbour_id, target.mean
"""

ITEM_CF_TOP_N = f"""
SELECT user_id,
       row_number() OVER (PARTITION BY user_id
                          ORDER BY round(score, 9) DESC, business_id)::INTEGER AS rank_no,
       business_id, score, n_sources
FROM ({SUGGESTION_CANDIDATES}) QUALIFY rank_no <= 10
"""

TOP_N_HIT_RATE = f"""
WITH liked AS (
    FROM (SELECT DISTINCT user_id, business_id FROM ({VALIDATION_PAIRS})
          WHERE stars >= 4 AND user_id IS NOT NULL AND business_id IS NOT NULL)
    LEFT JOIN ({ITEM_CF_TOP_N}) USING (user_id, business_id))
""" + " UNION ALL ".join(
    f"""SELECT {cutoff} AS cutoff, count(*) AS n_users, coalesce(sum(hits), 0)::BIGINT AS n_hits,
               avg((hits > 0)::INTEGER) AS hit_rate,
               sum(hits) / ({cutoff} * count(*)) AS mean_precision, avg(hits / n) AS mean_recall
        FROM (SELECT count(*) AS n, count(*) FILTER (rank_no <= {cutoff}) AS hits
              FROM liked GROUP BY user_id)"""
    for cutoff in (1, 5, 10)
)


def _bias_cte(name: str, group_key: str, fixed_bias_cte: str, join_key: str) -> str:
    return f"""{name} AS MATERIALIZED (
    SELECT {group_key}, sum(residual - bias) / (5 + count(*)) AS bias
    FROM residuals JOIN {fixed_bias_cte} USING ({join_key}) GROUP BY {group_key})"""


_BIAS_ITERATION_CTES = ", ".join(
    _bias_cte(f"businesses_{i}", "business_id", f"users_{i - 1}", "user_id")
    + ", "
    + _bias_cte(f"users_{i}", "user_id", f"businesses_{i}", "business_id")
    for i in range(1, 11)
)

BIAS_BASELINE = f"""
WITH ratings AS ({AVERAGED_RATINGS}),
     residuals AS (SELECT *, rating - avg(rating) OVER () AS residual FROM ratings),
     users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM ratings),
     {_BIAS_ITERATION_CTES}
SELECT file_pos, user_id, business_id,
       (SELECT avg(rating) FROM ratings) + coalesce(u.bias, 0) + coalesce(b.bias, 0) AS prediction
FROM ({VALIDATION_PAIRS})
LEFT JOIN users_10 u USING (user_id)
LEFT JOIN businesses_10 b USING (business_id)
"""
