"""Summary statistics for feature engineering."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    floor,
    get,
    least,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from starcast.operators.frames import limit_sketch_partitions, create_small_df
from starcast.operators.moments import compute_moments


def compute_correlations(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations, rounded to 9 decimals. Values must not be null."""
    moments = compute_moments(df, variables)
    rows = [
        (variables[i], variables[j], moments.n, moments.correlation(i, j))
        for i, j in combinations(range(len(variables)), 2)
    ]
    schema = "variable_a string, variable_b string, n bigint, correlation double"
    correlations = create_small_df(df.sparkSession, rows, schema)
    return correlations.withColumn("correlation", F.round("correlation", 9))


def _bin_index(value: Column, n_bins: int) -> Column:
    # The 5e-10 tolerance corrects values that floating-point scaling left just below a bin edge.
    return least(floor(value * n_bins + 5e-10), lit(n_bins - 1)).cast("int")


def compute_histograms(
    df: DataFrame, features: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute `train` and `val` row counts and mean training stars per scaled feature and bin."""
    is_train = col("dataset") == "train"
    values = df.select(
        is_train.alias("training"),
        when(is_train, col("stars")).alias("stars"),
        posexplode(array(*features)).alias("i", "value"),
    )
    bin_stats = values.groupBy("i", _bin_index(col("value"), n_bins).alias("bin")).agg(
        count_if("training").alias("n_train"),
        count_if(~col("training")).alias("n_val"),
        avg("stars").alias("mean_stars"),
    )
    bin_rows = [
        (i, name, b) for (i, name), b in product(enumerate(features), range(n_bins))
    ]
    all_bins = create_small_df(
        df.sparkSession, bin_rows, "i int, feature string, bin int"
    )
    return (
        all_bins.join(bin_stats, ["i", "bin"], "left")
        .fillna(0, ["n_train", "n_val"])
        .select("feature", "bin", "n_train", "n_val", "mean_stars")
    )


def approximate_quantiles(
    df: DataFrame,
    features: Sequence[str],
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute approximate quantiles of each feature in a single pass using mergeable sketches.

    Each result is an observed value whose rank is off by at most `rank_error` times the row count.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    sketches = [
        percentile_approx(f, probabilities, int(1 / rank_error)).alias(f)
        for f in features
    ]
    return (
        limit_sketch_partitions(df)
        .agg(count("*").alias("n"), *sketches)
        .unpivot("n", list(features), "feature", "quantiles")
        .select("*", posexplode(lit(list(percentiles))).alias("i", "pct"))
        .select("feature", "pct", "n", get("quantiles", "i").alias("approx_value"))
    )
