"""Tests for collaborative filtering under user skew. Low thresholds cover every path on small data."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    posexplode,
    when,
    xxhash64,
)

from starcast.collaborative import item_model, similarity, suggestions
from starcast.collaborative.biases import AlternatingBiases
from starcast.collaborative.factors import ALSFactorizer
from starcast.collaborative.item_model import ItemModel
from starcast.collaborative.neighbours import ApproximateNeighbours
from starcast.collaborative.ratings import RatingMatrix, estimate_distinct_raters
from starcast.collaborative.similarity import PearsonSimilarity
from starcast.features.profiles import full_features
from starcast.jobs import predict
from starcast.models.linear import LinearModel
from starcast.models.predictor import Predictor
from starcast.plans import collaborative_sql as sql
from starcast.plans import collaborative, profiles_sql
from starcast.sources.site import Site
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    add_file_positions,
    create_ratings_df,
    compute_rmse,
    collect_rows,
    run_with_stage_metrics,
    run_sql,
    count_shuffle_read_rows,
    write_tables,
)


def write_ratings(data_dir, rating_counts, n_businesses):
    """Write a data directory in which user `i` rates `rating_counts[i]` businesses."""
    rng = random.Random(3)
    train = [
        (f"u{user}", f"b{business}", float(rng.randint(1, 5)))
        for user, n_ratings in enumerate(rating_counts)
        for business in rng.sample(range(n_businesses), n_ratings)
    ]
    val = [
        (f"u{user}", f"b{b}", 3.0)
        for user in range(len(rating_counts) + 1)
        for b in range(0, 70, 3)
    ]
    tables = {
        "train_ratings": add_file_positions(train),
        "val_ratings": add_file_positions(val),
    }
    return write_tables(data_dir, tables)


@pytest.fixture(scope="module")
def heavy_dir(tmp_path_factory):
    rating_counts = [60, 60, 55, 50, 45, 45, 25, 20, 12, *[6, 3, 2, 1] * 10]
    return write_ratings(tmp_path_factory.mktemp("heavy"), rating_counts, 60)


@pytest.fixture(scope="module")
def model(spark, heavy_dir):
    return ItemModel.fit(Site(spark, heavy_dir).ratings("train"))


def named(similarities, matrix):
    return collect_rows(similarity.with_business_ids(similarities, matrix))


@pytest.mark.parametrize("block_size", [7, 57])
def test_tiling_and_deferring_heavy_users_preserve_similarities(
    model, heavy_dir, block_size
):
    actual = PearsonSimilarity(block_size=block_size).compute(model.matrix)
    assert_same_rows(
        named(actual, model.matrix), run_sql(heavy_dir, sql.ITEM_SIMILARITY).fetchall()
    )


def test_tiling_preserves_similarities_for_edge_case_ratings(spark, odd_dir):
    matrix = RatingMatrix.from_rows(Site(spark, odd_dir).ratings("train"))
    actual = PearsonSimilarity(block_size=4).compute(matrix)
    assert_same_rows(
        named(actual, matrix), run_sql(odd_dir, sql.ITEM_SIMILARITY).fetchall()
    )


def test_similarities_can_be_filtered_by_business(model, heavy_dir):
    target_ids = {"b1", "b17", "b40"}
    targets_df = model.matrix.businesses.where(col("business_id").isin(target_ids))
    actual = PearsonSimilarity(block_size=7).compute(model.matrix, targets_df)
    reference = run_sql(heavy_dir, sql.ITEM_SIMILARITY).fetchall()
    assert_same_rows(
        named(actual, model.matrix),
        [row for row in reference if target_ids & set(row[:2])],
    )


def test_users_rating_every_business_do_not_cause_quadratic_work(spark):
    """Self-joining the ratings of the two heavy users would produce ten billion rows."""
    businesses_df = spark.range(100_000)
    raters = array(lit("heavy 1"), lit("heavy 2"), floor(col("id") / 2).cast("string"))
    ratings_df = businesses_df.select(
        col("id").cast("string").alias("business_id"),
        posexplode(raters).alias("stars", "user_id"),
    )
    actual = PearsonSimilarity().compute(RatingMatrix.from_rows(ratings_df))
    assert collect_rows(actual.groupBy("n_common", "similarity").count()) == [
        (3, 1.0, 50_000)
    ]


def test_shuffle_stays_linear_with_one_heavy_user_among_many_ratings(spark):
    """The user's 1,000 ratings produce 499,500 pairs, fewer than the total number of ratings."""
    heavy_user_df = spark.range(1000).selectExpr(
        "'heavy' AS user_id", "string(id) AS business_id"
    )
    light_users_df = spark.range(600_000).selectExpr("string(id)", "string(id % 1000)")
    matrix = RatingMatrix.from_rows(
        heavy_user_df.union(light_users_df).withColumn("stars", lit(3.0))
    )
    stages = run_with_stage_metrics(
        spark, lambda: PearsonSimilarity().compute(matrix).count()
    )
    assert count_shuffle_read_rows(stages) < matrix.n_ratings + 20 * 1000


def test_each_pair_of_user_ratings_produces_one_term(spark):
    ratings_df = create_ratings_df(spark, [("u", f"b{i}", 3.0) for i in range(40)])
    pearson = PearsonSimilarity(min_common=1, block_size=7)
    entries = pearson.entries(RatingMatrix.from_rows(ratings_df))
    intra_list_terms = similarity.compute_intra_list_terms(
        similarity.listed(entries, "user_no")
    )
    assert (
        intra_list_terms.count() == pearson._tile_terms(entries).count() == 40 * 39 / 2
    )
    assert "Filter" not in get_executed_plan(intra_list_terms).split("Generate")[0]


def test_variance_is_nonzero_when_one_of_twenty_million_ratings_differs(spark):
    n = 20_000_000
    sums = (1, 2, n, *[5.0 * n - 1] * 2, *[25.0 * n - 9] * 3, 4.0, 4.0, 5.0, 5.0)
    columns = "a b n x y xx yy xy min_x min_y max_x max_y".split()
    terms = spark.range(1).select(*map(lit, sums)).toDF(*columns)
    assert collect_rows(PearsonSimilarity().correlate(terms)) == [(1, 2, n, 1.0)]


def test_fit_with_and_without_holdout_matches_separate_fits(spark, heavy_dir):
    train, pairs = (Site(spark, heavy_dir).ratings(name) for name in ("train", "val"))
    is_held_out = xxhash64("user_id", "business_id") % 4 == 0
    models = ItemModel.fit_with_and_without(
        train, is_held_out, PearsonSimilarity(block_size=30)
    )
    for model, ratings_df in zip(models, [train, train.where(~is_held_out)]):
        assert_same_rows(
            collect_rows(model.predict(pairs)),
            collect_rows(ItemModel.fit(ratings_df).predict(pairs)),
        )


def test_scanning_shorter_list_preserves_predictions(
    spark, heavy_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(item_model, "MAX_WALK", 5)
    site = Site(spark, heavy_dir)
    model_dir = str(tmp_path)
    predict.train_item_model(
        spark, site.ratings_path("train"), model_dir, for_streams=True
    )
    model = ItemModel.load(spark, model_dir)
    pairs = site.ratings("val")
    assert model.link_counts is not None
    scored = model.part_for(pairs).predict(pairs)
    expected = run_sql(heavy_dir, sql.PREDICT_RATINGS_ITEM_CF).fetchall()
    assert max(n_neighbours for *_, n_neighbours, _ in expected) == 20
    assert_same_rows(collect_rows(scored.drop("stars")), expected)


def test_splitting_heavy_users_across_tasks_preserves_candidates(model, heavy_dir):
    actual = model.matrix.with_pair_ids(
        suggestions.candidates(model, max_user_n_per_task=10)
    )
    expected = run_sql(heavy_dir, sql.SUGGESTION_CANDIDATES)
    assert_same_rows(collect_rows(actual.select(expected.columns)), expected.fetchall())


def test_reranking_keeps_top_scoring_candidates(spark, odd_dir):
    site = Site(spark, odd_dir)
    predictor = Predictor(full_features(site), LinearModel(0.0, {"f0": 1.0, "f1": 2.0}))
    expected_sql = f"""
        SELECT user_id,
               row_number() OVER (PARTITION BY user_id ORDER BY f1 DESC, business_id) AS rank_no,
               count(*) OVER (PARTITION BY user_id), business_id, f0 + 2 * f1
        FROM ({sql.SUGGESTION_CANDIDATES})
        JOIN ({profiles_sql.USER_FEATURES}) USING (user_id)
        JOIN ({profiles_sql.BUSINESS_FEATURES}) USING (business_id)
        WHERE COLUMNS(*) IS NOT NULL QUALIFY rank_no <= 3"""
    actual = suggestions.rerank(ItemModel.fit(site.ratings("train")), predictor, n=3)
    assert_same_rows(collect_rows(actual), run_sql(odd_dir, expected_sql).fetchall())


def assert_valid_approx_neighbors(neighbours_df, data_dir):
    """Validate approximate neighbours and return the approximate-to-exact total similarity ratio."""
    approx = neighbours_df.toPandas()
    exact = run_sql(data_dir, sql.ITEM_NEIGHBOURS).df()
    expected = {
        (a, b): stats
        for a, b, *stats in run_sql(data_dir, sql.ITEM_SIMILARITY).fetchall()
    }
    for business, _, neighbour, *values in approx.itertuples(index=False):
        assert values == pytest.approx(
            expected[min(business, neighbour), max(business, neighbour)]
        )
    ratio = approx["similarity"].sum() / exact["similarity"].sum()
    assert (
        ratio >= 0.9
        and approx["business_id"].nunique() >= 0.9 * exact["business_id"].nunique()
    )
    return ratio


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
def test_approx_neighbours_are_valid_and_near_optimal(request, spark, data):
    data_dir = request.getfixturevalue(data)
    assert_valid_approx_neighbors(
        collaborative.approx_item_neighbours(spark, data_dir), data_dir
    )


@pytest.mark.parametrize("light_users", [200, 4])
def test_candidates_from_heavy_users_alone_are_near_optimal(
    spark, tmp_path, light_users
):
    data_dir = write_ratings(tmp_path, [600] * 8 + [8] * light_users, 600)
    neighbours_df = collaborative.approx_item_neighbours(spark, data_dir)
    assert assert_valid_approx_neighbors(neighbours_df, data_dir) < 0.9999


def test_candidate_count_scales_linearly_with_heavy_user_ratings(spark):
    def count_candidates(n):
        users = explode(lit(list("abcdefghij"))).alias("user_id")
        pairs_df = spark.range(n).select(
            col("id").cast("string").alias("business_id"), users
        )
        matrix = RatingMatrix.from_rows(
            pairs_df.withColumn("stars", xxhash64("*") % 3 + 3.0)
        )
        return (
            ApproximateNeighbours(bucket_size=8).candidate_similarities(matrix).count()
        )

    small_count = count_candidates(2000)
    large_count = count_candidates(8000)
    assert large_count <= 10 * 8000 * 7 / 2 and large_count < 4.5 * small_count


def test_salting_preserves_biases_without_shuffling_ratings_every_iteration(
    spark, tmp_path
):
    data_dir = write_ratings(tmp_path, [150] * 150, 150)
    site = Site(spark, data_dir)
    biases = AlternatingBiases(rows_per_salt=80)
    fitted = []
    matrix = RatingMatrix.from_rows(site.ratings("train"))
    stages = run_with_stage_metrics(spark, lambda: fitted.append(biases.fit(matrix)))
    assert count_shuffle_read_rows(stages) < 4 * matrix.n_ratings
    scored = fitted[0].predict(site.ratings("val").drop("stars"))
    assert_same_rows(
        collect_rows(scored), run_sql(data_dir, sql.BIAS_BASELINE).fetchall()
    )


def test_distinct_rater_estimates_are_within_tolerance(spark):
    rater_counts = {"1": 1, "40": 40, "3000": 3000, "60000": 60_000}
    df = spark.range(90_000).select(
        "id", explode(lit(list(rater_counts))).alias("business_id")
    )
    user = (col("id") % col("business_id").cast("int")).cast("string")
    df = df.withColumn("user_id", when(user == "0", "").otherwise(user))
    for business, n_rows, n_raters in estimate_distinct_raters(
        df.withColumn("stars", lit(4.0))
    ).collect():
        assert n_rows == 90_000 and n_raters == pytest.approx(
            rater_counts[business], rel=0.03
        )


def test_als_recovers_preferences_when_hot_keys_are_salted(spark):
    rng = np.random.default_rng(4)
    stars = 3 + np.outer(rng.choice([-1, 1], 150), rng.choice([-1.5, 1.5], 12))
    ratings = [
        (f"u{u}", f"b{b}", float(value)) for (u, b), value in np.ndenumerate(stars)
    ]
    held_out = ratings[::7]
    matrix = RatingMatrix.from_rows(
        create_ratings_df(spark, sorted(set(ratings) - set(held_out)))
    )
    factors = ALSFactorizer(rows_per_salt=40).fit(matrix)
    scored = factors.predict(create_ratings_df(spark, held_out)).toPandas()
    assert (
        scored["known"].all()
        and compute_rmse(scored["prediction"], scored["stars"]) < 0.75
    )
