"""Point-in-time user and business features, as of when each review was posted.

A profile's average rating includes the rating being predicted. These features avoid that target
leakage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, try_divide

from starcast.concurrency import map_concurrently
from starcast.functions.nulls import all_not_null
from starcast.functions.numbers import is_finite
from starcast.operators.frames import union_all
from starcast.operators.running import exclusive_running_totals
from starcast.operators.salting import salted_lookup
from starcast.sources.ratings import PAIR
from starcast.storage.scratch import materialize

_ENTITY_TYPES = ("user", "business")
HISTORY_COLUMNS = tuple(
    f"{entity}_{measure}"
    for entity in _ENTITY_TYPES
    for measure in ("reviews", "mean", "tips")
)


def with_history(reviews: DataFrame, tips: DataFrame) -> DataFrame:
    """Return the reviews that have both IDs, finite stars and a timestamp, with `HISTORY_COLUMNS`.

    These columns hold the counts of strictly earlier reviews and tips, and those reviews' mean stars.
    """
    valid_reviews = reviews.filter(
        all_not_null([*PAIR, "posted_at"]) & is_finite("stars")
    )
    valid_reviews = valid_reviews.select("review_id", *PAIR, "posted_at", "stars")

    def build_history(entity: str) -> DataFrame:
        key_cols = [f"{entity}_id", "posted_at"]
        review_events = valid_reviews.select(
            *key_cols, lit(1).alias("reviews"), "stars"
        )
        tip_events = tips.select(*key_cols, lit(1).alias("tips")).dropna()
        history = exclusive_running_totals(
            union_all([review_events, tip_events]), *key_cols
        ).select(
            *key_cols,
            col("reviews").alias(f"{entity}_reviews"),
            try_divide("stars", "reviews").alias(f"{entity}_mean"),
            col("tips").alias(f"{entity}_tips"),
        )
        return materialize(history, f"{entity}-history")

    enriched = valid_reviews
    for key, history in zip(
        PAIR, map_concurrently(valid_reviews.sparkSession, build_history, _ENTITY_TYPES)
    ):
        enriched = salted_lookup(
            enriched, history, key, "posted_at", sample_from=valid_reviews
        )
    return enriched
