"""Queries that read tables as streams, process all available data, and return the stored result.

If `folder` is given, a query persists its state there, and later calls process only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.jobs import predict
from starcast.models.profile_means import ProfileMeans
from starcast.sources.site import Site
from starcast.sources.tables import table_path
from starcast.storage.scratch import scratch_path
from starcast.storage.versions import VersionedFolder
from starcast.streaming import totals
from starcast.streaming.batches import run_available_now, read_stream
from starcast.streaming.ingest import DeliveryIngest
from starcast.streaming.scoring import ItemModelScoring, PredictorScoring
from starcast.streaming.training import DenseTraining


def _read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, table), table)


def stream_delivery_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Route incoming raw lines to typed tables or quarantine, and count them per entity."""
    job = DeliveryIngest(spark, folder or scratch_path(spark, "ingest"))
    run_available_now(job.writer(_read_table_stream(spark, data_dir, "delivery_lines")))
    return job.counts()


def stream_user_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert each user's latest attributes from profile records that may arrive out of order."""
    job = totals.CurrentUsers(spark, folder or scratch_path(spark, "users"))
    run_available_now(job.writer(_read_table_stream(spark, data_dir, "user_profiles")))
    return job.read()


def stream_business_activity(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute per-business counts and their scaled features from the photo and tip streams."""
    job = totals.BusinessActivity(spark, folder or scratch_path(spark, "activity"))
    run_available_now(
        job.writer(
            _read_table_stream(spark, data_dir, "photos"),
            _read_table_stream(spark, data_dir, "tips"),
        )
    )
    return job.read(Site(spark, data_dir).table("business_profiles"))


def stream_business_rating_means(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute each business's mean rating from a stream that may repeat user-business pairs."""
    job = totals.BusinessRatingMeans(spark, folder or scratch_path(spark, "means"))
    run_available_now(job.writer(_read_table_stream(spark, data_dir, "train_ratings")))
    return job.read()


def stream_monthly_error(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute the monthly RMSE of profile-mean predictions on a stream of reviews."""
    job = totals.MonthlyError(spark, folder or scratch_path(spark, "months"))
    profile_means = ProfileMeans.from_site(Site(spark, data_dir))
    run_available_now(
        job.writer(_read_table_stream(spark, data_dir, "reviews"), profile_means)
    )
    return job.read()


def stream_word_count(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute running word counts over a stream of tips."""
    job = totals.WordCounts(spark, folder or scratch_path(spark, "words"))
    run_available_now(job.writer(_read_table_stream(spark, data_dir, "tips")))
    return job.read()


def stream_score_item_cf(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train and save an item-based model if none exists, then score a stream of pairs."""
    job = ItemModelScoring(spark, folder or scratch_path(spark, "predictions"))
    model_folder = f"{job.store.folder}/model"
    if not VersionedFolder(spark, model_folder).latest():
        ratings_path = Site(spark, data_dir).ratings_path("train")
        predict.train_item_model(spark, ratings_path, model_folder, for_streams=True)
    run_available_now(
        job.writer(_read_table_stream(spark, data_dir, "val_ratings"), model_folder)
    )
    return job.read().drop("n_neighbours")


def stream_score_boosted(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train and save boosted trees with their profiles if needed, then score a stream of pairs."""
    job = PredictorScoring(spark, folder or scratch_path(spark, "predictions"))
    model_folder = f"{job.store.folder}/model"
    if not VersionedFolder(spark, model_folder).latest():
        predict.train_model(spark, data_dir, model_folder, predict.BOOSTED)
    run_available_now(
        job.writer(_read_table_stream(spark, data_dir, "val_ratings"), model_folder)
    )
    return job.read()


def stream_dense_training(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train the network on a ratings stream; return each batch's pre- and post-training error."""
    job = DenseTraining(spark, folder or scratch_path(spark, "network"))
    run_available_now(
        job.writer(
            _read_table_stream(spark, data_dir, "train_ratings"), Site(spark, data_dir)
        )
    )
    return job.read()
