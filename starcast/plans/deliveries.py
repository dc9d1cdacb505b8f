"""Queries that ingest a delivery (a batch of raw lines) and apply it to stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.jobs import deliveries
from starcast.jobs.retraining import ModelStore
from starcast.operators.frames import union_with_label
from starcast.operators.numbering import number_rows
from starcast.sources.ratings import PAIR
from starcast.sources.site import Site
from starcast.sources.tables import read_table
from starcast.storage.scratch import scratch_path
from starcast.storage.versions import Version


def _load(spark: SparkSession, data_dir: str, strict: bool, *entities: str) -> Version:
    lines_df = read_table(spark, data_dir, "delivery_lines")
    return deliveries.load_delivery(
        lines_df, scratch_path(spark, "loaded"), entities or None, strict
    )


def load_business_json(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Load business records that have all required feature fields into a typed table."""
    return _load(spark, data_dir, strict, "business").read("business")


def load_user_json(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Load user records that have all required feature fields into a typed table."""
    return _load(spark, data_dir, strict, "user").read("user")


def load_activity_json(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Load valid reviews, photos, tips and check-ins into typed tables and return their union."""
    entities = ("review", "photo", "tip", "checkin")
    version = _load(spark, data_dir, strict, *entities)
    activity_df = union_with_label(
        "entity", {entity: version.read(entity) for entity in entities}
    )
    return activity_df.select("file_pos", "entity", *PAIR, "stars", "slots")


def load_ratings_csv(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Load valid ratings and unrated pairs, numbered in file order."""
    ratings_df = number_rows(_load(spark, data_dir, strict, "rating").read("rating"))
    return ratings_df.select("file_pos", "row_no", *PAIR, "stars")


def delivery_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery's invalid lines with their rejection reasons."""
    lines_df = read_table(spark, data_dir, "delivery_lines")
    return deliveries.validate_delivery(
        lines_df, scratch_path(spark, "validated")
    ).read("quarantine")


def _apply(
    tables_cls: type[deliveries.IncrementalTables], spark: SparkSession, data_dir: str
) -> Version:
    tables = tables_cls(spark, scratch_path(spark, "maintained"))
    tables.create(Site(spark, data_dir))
    return tables.apply(read_table(spark, data_dir, "delivery_lines"))


def merge_business_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery into the business table and return each row with its merge action."""
    return _apply(deliveries.BusinessTable, spark, data_dir).read("businesses")


def merge_user_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery into the user table and return each row with its merge action."""
    return _apply(deliveries.UserTable, spark, data_dir).read("users")


def refresh_business_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The business features after the delivery, scaled anew from the stored state."""
    return _apply(deliveries.BusinessFeatureTables, spark, data_dir).read(
        "business_features"
    )


def refresh_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user features after the delivery, scaled anew from the stored state."""
    return _apply(deliveries.UserFeatureTables, spark, data_dir).read("user_features")


def refresh_item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delivery's ratings and return the updated and previous item similarities."""
    return _apply(deliveries.SimilarityTables, spark, data_dir).read("similarities")


def retrain_after_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current and retrained boosted tree models and report which is published."""
    lines_df = read_table(spark, data_dir, "delivery_lines")
    return ModelStore(spark, scratch_path(spark, "models")).retrain(
        Site(spark, data_dir), lines_df
    )
