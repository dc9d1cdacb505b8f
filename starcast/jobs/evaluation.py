"""Jobs that evaluate predictions against ground-truth ratings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_if,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from starcast.collaborative.ratings import (
    RatingMatrix,
    average_pair_ratings,
    aggregate_pair_totals,
)
from starcast.concurrency import run_concurrently
from starcast.functions.metrics import prediction_error, mae, rmse, squared_error
from starcast.functions.numbers import round_half_up
from starcast.models.profile_means import ProfileMeans
from starcast.operators.frames import create_small_df, aggregate_to_rows
from starcast.operators.keyed import lookup, top_overall
from starcast.sources.predictions import scan_predictions
from starcast.sources.ratings import PAIR, is_usable, read_unordered_ratings
from starcast.sources.site import Site


def evaluate_prediction_file(
    spark: SparkSession, predictions_path: str, ratings_path: str
) -> DataFrame:
    """Return one row with the file's `n_lines`, scored and missing rating counts, and `rmse`.

    Duplicate predictions for a pair are averaged, and every duplicate rating counts. Both sides
    are aggregated to one row per pair before the join, so duplicates cause no fan-out or skew.
    """
    predicted = (
        scan_predictions(spark, predictions_path)
        .groupBy(*PAIR)
        .agg(count("*").alias("lines"), avg("prediction").alias("prediction"))
    )
    actual = (
        read_unordered_ratings(spark, ratings_path)
        .filter(is_usable())
        .groupBy(*PAIR)
        .agg(
            count("*").alias("n"),
            avg("stars").alias("stars"),
            var_pop("stars").alias("var"),
        )
    )
    n_scored = F.sum(when(isnotnull("prediction"), col("n")))
    sum_squared_error = F.sum(
        col("n") * (col("var") + prediction_error() * prediction_error())
    )
    report = actual.join(predicted, list(PAIR), "full").agg(
        F.sum("lines").alias("n_lines"),
        n_scored.alias("n_scored"),
        F.sum(when(isnull("prediction"), col("n"))).alias("n_missing"),
        sqrt(sum_squared_error / n_scored).alias("rmse"),
    )
    return report.fillna(0, ["n_lines", "n_scored", "n_missing"])


def evaluate_baselines(site: Site) -> DataFrame:
    """Compute validation RMSE and MAE for four baselines, on the rows all of them can score."""
    ratings = average_pair_ratings(
        aggregate_pair_totals(site.unordered_ratings("train"))
    )
    profiles, (global_mean,) = run_concurrently(
        site.spark,
        lambda: ProfileMeans.from_site(site),
        ratings.agg(avg("rating")).first,
    )
    scored = (
        profiles.predict(site.unordered_ratings("val"), "profile_mean")
        .dropna(subset=["stars", "profile_mean"])
        .withColumn("global_mean", lit(global_mean).cast("double"))
    )
    return aggregate_to_rows(
        scored,
        [
            {
                "predictor": lit(name),
                "n": count("*"),
                "rmse": rmse(name),
                "mae": mae(name),
            }
            for name in (
                "global_mean",
                "user_average",
                "business_stars",
                "profile_mean",
            )
        ],
    )


def _filter_evaluable_rows(scored: DataFrame) -> DataFrame:
    return scored.dropna(subset=["prediction", "stars"])


def compute_error_bands(scored: DataFrame, max_band: int = 4) -> DataFrame:
    """Count total, over- and under-predictions in each one-star band of absolute error."""
    error = round_half_up(prediction_error(), 9)
    counts = (
        _filter_evaluable_rows(scored)
        .select(error.alias("miss"))
        .groupBy(floor(least(F.abs("miss"), lit(max_band))).cast("int").alias("band"))
        .agg(
            count("*").alias("n"),
            count_if(col("miss") > 0).alias("n_over"),
            count_if(col("miss") < 0).alias("n_under"),
        )
    )
    counts_by_band = {band: band_counts for band, *band_counts in counts.collect()}
    total = sum(n for n, _, _ in counts_by_band.values())
    bands = create_small_df(
        scored.sparkSession,
        [(band, *counts_by_band.get(band, (0, 0, 0))) for band in range(max_band + 1)],
        "band int, n bigint, n_over bigint, n_under bigint",
    )
    return bands.withColumn("share", try_divide("n", lit(total)))


def compute_error_by_history(
    scored: DataFrame, matrix: RatingMatrix, bin_edges: Sequence[int] = (1, 5, 20, 100)
) -> DataFrame:
    """Compute RMSE by `basis` and by the binned number of businesses the user rated in training."""
    bin_start = greatest(
        lit(0), *(when(col("user_n") >= edge, edge) for edge in bin_edges)
    )
    per_user = (
        _filter_evaluable_rows(scored)
        .groupBy("user_id", "basis")
        .agg(count("*").alias("rows"), squared_error().alias("squared_error"))
    )
    return (
        lookup(per_user, matrix.users, "user_id")
        .groupBy(bin_start.alias("history_from"), "basis")
        .agg(
            F.sum("rows").alias("n"),
            count("user_id").alias("n_users"),
            sqrt(F.sum("squared_error") / F.sum("rows")).alias("rmse"),
        )
    )


def top_businesses_by_error(
    scored: DataFrame, names: DataFrame, k: int = 100
) -> DataFrame:
    """Return the top `k` businesses by total squared error, with their names where known."""
    per_business = (
        _filter_evaluable_rows(scored)
        .dropna(subset="business_id")
        .groupBy("business_id")
        .agg(
            count("*").alias("n"),
            squared_error().alias("squared_error"),
            rmse().alias("rmse"),
        )
    )
    top_k = top_overall(
        per_business, [F.round("squared_error", 6).desc(), asc("business_id")], k
    )
    return lookup(top_k, names, "business_id").select(
        "rank_no", "business_id", "name", "n", "squared_error", "rmse"
    )
