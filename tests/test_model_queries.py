"""Tests for held-out accuracy and output invariants of the queries that fit a model."""

import numpy as np
import pytest

from starcast.features.profiles import (
    BUSINESS_ONLY_FEATURES,
    EXTENDED_FEATURES,
    FULL_FEATURES,
)
from starcast.jobs.experiments import FEATURE_SETS
from starcast.plans import (
    collaborative,
    collaborative_sql,
    deliveries,
    experiments,
    features,
    features_sql,
    history,
    history_sql,
    matrices,
    matrices_sql,
    predictions,
    profiles_sql,
    steps,
    streams,
    words,
)
from tests.support import compute_rmse, run_sql

# Maps each query to its expected row count when all input tables are empty.
QUERIES = {
    experiments.boosted_cross_validation: 3,
    experiments.boosted_error_by_tree_count: 50,
    experiments.boosted_feature_importance: 10,
    experiments.compare_models: 3,
    experiments.feature_set_comparison: 3,
    experiments.blend_trees_item_cf: 0,
    experiments.boosted_top_n: 0,
    predictions.predict_ratings_full: 0,
    predictions.predict_ratings_business_only: 0,
    predictions.predict_ratings_boosted: 0,
    predictions.predict_ratings_boosted_business_only: 0,
    predictions.predict_ratings_extended: 0,
    history.backtest_by_year: 0,
    predictions.linear_baseline: 0,
    predictions.score_with_saved_model: 0,
    matrices.matrix_train_evaluate: 1,
    matrices.dense_train_resume: 6,
    matrices.dense_variant_search: 4,
    collaborative.latent_factor_ratings: 0,
    deliveries.retrain_after_delivery: 2,
    streams.stream_score_boosted: 0,
    streams.stream_dense_training: 1,
    steps.network_weights: 0,
    steps.network_test_predictions: 0,
    steps.tree_summary: 0,
    steps.mean_filled_tree_predictions: 0,
}
EMPTY_TABLE_QUERIES = QUERIES | {
    matrices.dense_full_batch_training: 11,
    features.approx_feature_quantiles: 50,
    collaborative.approx_distinct_raters: 0,
    collaborative.approx_item_neighbours: 0,
    words.approx_frequent_words: 0,
}

# Maps each query that scores all pairs to its features and maximum RMSE ratio to a linear baseline.
PREDICTORS = {
    predictions.predict_ratings_full: (FULL_FEATURES, 1.10),
    predictions.predict_ratings_business_only: (BUSINESS_ONLY_FEATURES, 1.05),
    predictions.predict_ratings_boosted: (FULL_FEATURES, 1.03),
    predictions.predict_ratings_boosted_business_only: (BUSINESS_ONLY_FEATURES, 1.03),
    streams.stream_score_boosted: (FULL_FEATURES, 1.03),
}


@pytest.fixture(scope="module")
def result(spark, pool, medium_dir):
    """Return a function that fetches a query's result on the medium tables as a pandas DataFrame."""
    futures = {
        q: pool.submit(lambda q=q: q(spark, medium_dir).toPandas()) for q in QUERIES
    }
    return lambda query: futures[query].result()


@pytest.fixture(scope="module")
def result_without_rows(spark, pool, empty_dir):
    futures = {
        q: pool.submit(lambda q=q: q(spark, empty_dir).toPandas())
        for q in EMPTY_TABLE_QUERIES
    }
    return lambda query: futures[query].result()


@pytest.fixture(scope="module")
def rows(medium_dir):
    """Return all ratings with their 13 features, computed in DuckDB."""
    return (
        run_sql(medium_dir, features_sql.FEATURES_EXTENDED)
        .df()
        .fillna({"f_variance": 0})
    )


@pytest.fixture(scope="module")
def matrix_rows(medium_dir):
    return run_sql(medium_dir, matrices_sql.MATRIX_EXAMPLES).df()


def split(df, feature_cols=FULL_FEATURES):
    """Drop rows with a null feature or label, then split into training and held-out sets."""
    complete = df.dropna(subset=[*feature_cols, "stars"])
    return (
        complete[complete["dataset"] == "train"],
        complete[complete["dataset"] != "train"],
    )


def linear_predictions(train, test, feature_cols=FULL_FEATURES):
    def build_design_matrix(df):
        return np.column_stack([np.ones(len(df)), df[list(feature_cols)]])

    return (
        build_design_matrix(test)
        @ np.linalg.lstsq(build_design_matrix(train), train["stars"])[0]
    )


def linear_rmse(train, test, feature_cols=FULL_FEATURES):
    return compute_rmse(linear_predictions(train, test, feature_cols), test["stars"])


def join_pair_features(scored, features_df):
    """Join scored rows to the validation pairs' features, asserting exactly one row per pair."""
    join_keys = ["file_pos", "user_id", "business_id"]
    pairs = features_df[features_df["dataset"] == "val"]
    merged = pairs.merge(
        scored, on=join_keys, validate="one_to_one", suffixes=("", "_own")
    )
    assert len(merged) == len(pairs) == len(scored)
    return merged


@pytest.mark.parametrize("query", PREDICTORS)
def test_prediction_rmse_is_comparable_to_linear_baseline(result, rows, query):
    feature_cols, max_ratio = PREDICTORS[query]
    scored = join_pair_features(result(query), rows)
    assert (
        np.isfinite(scored["prediction"])
        == scored[list(feature_cols)].notna().all(axis=1)
    ).all()
    assert scored.groupby(list(feature_cols))["prediction"].agg(np.ptp).max() < 1e-9
    baseline_rmse = linear_rmse(*split(rows, feature_cols), feature_cols)
    assert (
        compute_rmse(scored["prediction"], scored["stars"]) <= max_ratio * baseline_rmse
    )


@pytest.mark.parametrize(
    "query", [predictions.predict_ratings_full, streams.stream_score_boosted]
)
def test_each_edge_case_pair_has_one_output_row(spark, odd_dir, query):
    edge_case_rows = run_sql(odd_dir, features_sql.FEATURES_FULL).df()
    scored = join_pair_features(query(spark, odd_dir).toPandas(), edge_case_rows)
    assert scored["complete"].any() and not scored["complete"].all()
    assert (np.isfinite(scored["prediction"]) == scored["complete"]).all()


def test_linear_baseline_matches_numpy(result, rows):
    scored = join_pair_features(result(predictions.linear_baseline), rows)
    expected = linear_predictions(split(rows)[0], scored)
    assert scored["prediction"].to_numpy() == pytest.approx(
        expected, rel=1e-9, nan_ok=True
    )


def test_reloaded_models_reproduce_predictions(result, rows):
    all_scored = result(predictions.score_with_saved_model)
    for model, max_ratio in {"dense_network": 1.10, "boosted_trees": 1.03}.items():
        scored = join_pair_features(all_scored[all_scored["model"] == model], rows)
        original = scored["prediction"].to_numpy()
        reloaded = scored["reloaded_prediction"].to_numpy()
        assert reloaded == pytest.approx(original, rel=1e-12, nan_ok=True)
        assert compute_rmse(reloaded, scored["stars"]) <= max_ratio * linear_rmse(
            *split(rows)
        )


def test_extended_feature_models_are_comparable_to_linear_baseline(result, rows):
    all_scored = result(predictions.predict_ratings_extended)
    baseline_rmse = linear_rmse(*split(rows), EXTENDED_FEATURES)
    for model, max_ratio in {"dense_network": 1.10, "boosted_trees": 1.03}.items():
        scored = join_pair_features(all_scored[all_scored["model"] == model], rows)
        assert (
            np.isfinite(scored["prediction"])
            == scored[list(FULL_FEATURES)].notna().all(axis=1)
        ).all()
        assert (
            compute_rmse(scored["prediction"], scored["stars"])
            <= max_ratio * baseline_rmse
        )


def test_backtest_trains_only_on_prior_years(result, medium_dir):
    reviews = run_sql(medium_dir, history_sql.FEATURES_AS_OF).df()
    years = reviews["posted_at"].dt.year
    stars = reviews["stars"]
    report = result(history.backtest_by_year).sort_values("test_year")
    assert list(report["test_year"]) == sorted(set(years))[1:]
    for year, n_train, n_test, mean_rmse, _ in report.itertuples(index=False):
        train = stars[years < year]
        test = stars[years == year]
        assert (n_train, n_test) == (len(train), len(test))
        assert mean_rmse == pytest.approx(compute_rmse(train.mean(), test))
    assert report["rmse"].iloc[-1] < report["mean_rmse"].iloc[-1]


def test_mean_imputation_scores_every_pair(result, rows):
    scored = join_pair_features(result(steps.mean_filled_tree_predictions), rows)
    assert np.isfinite(scored["prediction"]).all()
    imputed = scored[~scored["complete"]]
    assert (
        compute_rmse(imputed["prediction"], imputed["stars"]) < imputed["stars"].std()
    )


def test_models_are_ranked_on_same_rows(result, rows, medium_dir):
    ranking = (
        result(experiments.compare_models).sort_values("rank_no").set_index("model")
    )
    train, val = split(rows)
    cf_scored = val.merge(
        run_sql(medium_dir, collaborative_sql.PREDICT_RATINGS_ITEM_CF).df()
    )
    assert list(ranking["n"]) == [len(val)] * 3 and list(ranking["rank_no"]) == [
        1,
        2,
        3,
    ]
    rmse_by_model = ranking["rmse"]
    assert rmse_by_model.is_monotonic_increasing
    assert rmse_by_model["item_cf"] == pytest.approx(
        compute_rmse(cf_scored["prediction"], cf_scored["stars"])
    )
    assert rmse_by_model["dense_network"] <= 1.10 * linear_rmse(train, val)
    assert rmse_by_model["boosted_trees"] <= 1.03 * linear_rmse(train, val)


def test_feature_sets_are_evaluated_on_same_rows(result, rows):
    report = result(experiments.feature_set_comparison).set_index("feature_set")
    train, val = split(rows)
    for name, feature_cols in FEATURE_SETS.items():
        *counts, rmse = report.loc[name]
        assert counts == [len(feature_cols), len(train), len(val)]
        assert rmse <= 1.03 * linear_rmse(train, val, feature_cols)


def test_adding_trees_never_increases_training_rmse(result, rows):
    curve = result(experiments.boosted_error_by_tree_count).sort_values("n_trees")
    assert list(curve["n_trees"]) == list(range(1, 51))
    assert curve["train_rmse"].is_monotonic_decreasing
    assert list(curve.index[curve["best"]]) == [curve["val_rmse"].idxmin()]
    assert curve["val_rmse"].min() <= 1.03 * linear_rmse(*split(rows))
    assert (
        result(steps.tree_summary)
        .sort_values("tree_no")["train_rmse"]
        .is_monotonic_decreasing
    )


def test_cross_validation_predicts_every_training_row_once(result, rows):
    report, (train, _) = result(experiments.boosted_cross_validation), split(rows)
    assert sorted(report["max_depth"]) == [3, 5, 7] and set(report["n"]) == {len(train)}
    assert list(report.index[report["best"]]) == [report["rmse"].idxmin()]
    assert report["rmse"].min() <= 1.03 * linear_rmse(train, train)


def test_average_rating_features_have_highest_importance(result):
    importances = result(experiments.boosted_feature_importance).sort_values("rank_no")
    assert (
        importances["share"].sum() == pytest.approx(1)
        and (importances["share"] >= 0).all()
    )
    assert set(importances["feature"][:2]) == {"f0", "f1"}


def test_blend_outperforms_component_models(result, rows, medium_dir):
    scored = join_pair_features(
        result(experiments.blend_trees_item_cf), rows
    ).sort_values("file_pos")
    cf_preds = scored["cf_prediction"]
    tree_preds = scored["tree_prediction"]
    expected_cf = (
        run_sql(medium_dir, collaborative_sql.PREDICT_RATINGS_ITEM_CF)
        .order("file_pos")
        .df()
    )
    assert np.allclose(cf_preds, expected_cf["prediction"])
    (weight,) = set(scored["weight"])
    assert 0 < weight < 1
    blended = weight * cf_preds + (1 - weight) * tree_preds
    assert np.allclose(scored["prediction"], blended.fillna(cf_preds))
    stars = scored["stars"].where(tree_preds.notna())
    assert compute_rmse(blended, stars) < min(
        compute_rmse(cf_preds, stars), compute_rmse(tree_preds, stars)
    )


def test_boosted_trees_rerank_item_cf_candidates(result, medium_dir):
    candidates_sql = f"""FROM ({collaborative_sql.SUGGESTION_CANDIDATES})
        JOIN ({profiles_sql.USER_FEATURES}) USING (user_id)
        JOIN ({profiles_sql.BUSINESS_FEATURES}) USING (business_id) WHERE COLUMNS(*) IS NOT NULL"""
    candidates = (
        run_sql(medium_dir, candidates_sql)
        .df()
        .groupby("user_id")["business_id"]
        .agg(set)
    )
    top_n_by_user = (
        result(experiments.boosted_top_n).sort_values("rank_no").groupby("user_id")
    )
    assert set(top_n_by_user.groups) == set(candidates.index)
    for user, top_n in top_n_by_user:
        user_candidates = candidates[user]
        assert set(top_n["n_candidates"]) == {len(user_candidates)}
        assert list(top_n["rank_no"]) == list(
            range(1, min(10, len(user_candidates)) + 1)
        )
        assert (
            top_n["business_id"].is_unique
            and set(top_n["business_id"]) <= user_candidates
        )
        sort_keys = list(zip(-top_n["score"], top_n["business_id"]))
        assert sort_keys == sorted(sort_keys)


def test_latent_factors_outperform_bias_baseline(result, rows, medium_dir):
    scored = join_pair_features(result(collaborative.latent_factor_ratings), rows)
    ratings = run_sql(medium_dir, collaborative_sql.AVERAGED_RATINGS).df()
    is_known = scored["user_id"].isin(ratings["user_id"])
    is_known &= scored["business_id"].isin(ratings["business_id"])
    assert (scored["known"] == is_known).all() and (
        np.isfinite(scored["prediction"]) == is_known
    ).all()
    baseline = join_pair_features(
        run_sql(medium_dir, collaborative_sql.BIAS_BASELINE).df(), rows
    )
    stars = scored["stars"].where(is_known)
    assert compute_rmse(scored["prediction"], stars) < compute_rmse(
        baseline["prediction"], stars
    )


def test_network_learns_from_feature_matrix(result, matrix_rows):
    train, test = split(matrix_rows)
    ((n_train, n_test, mean_rmse, rmse),) = result(
        matrices.matrix_train_evaluate
    ).to_numpy()
    assert (n_train, n_test) == (len(train), len(test))
    assert mean_rmse == pytest.approx(
        compute_rmse(train["stars"].mean(), test["stars"])
    )
    assert rmse <= 1.10 * linear_rmse(train, test)


def test_exported_weights_reproduce_predictions_for_all_valid_lines(
    result, matrix_rows, medium_dir
):
    lines = run_sql(medium_dir, matrices_sql.LOAD_FEATURE_MATRIX).df()
    valid_lines = lines.query("valid and dataset == 'test'")
    test = valid_lines.merge(result(steps.network_test_predictions), how="outer")
    assert (
        len(test.merge(matrix_rows.dropna())) == len(split(matrix_rows)[1]) < len(test)
    )
    activations = test[list(FULL_FEATURES)].to_numpy()
    for layer, layer_rows in (
        result(steps.network_weights).fillna({"input": -1}).groupby("layer")
    ):
        weights = layer_rows.pivot(
            index="input", columns="unit", values="value"
        ).to_numpy()
        activations = (
            np.maximum(activations, 0) if layer > 1 else activations
        ) @ weights[1:] + weights[0]
    assert np.allclose(activations[:, 0], test["prediction"])


def test_resumed_run_matches_uninterrupted_run(result, matrix_rows):
    train, test = split(matrix_rows)
    runs = result(matrices.dense_train_resume).pivot(index="epoch", columns="run_name")
    assert list(runs["rmse"]["resumed"]) == pytest.approx(
        list(runs["rmse"]["straight"]), rel=1e-12
    )
    assert list(runs["examples_seen"]["resumed"]) == [
        len(train) * epoch for epoch in (1, 2, 3)
    ]
    assert runs["rmse"]["resumed"][3] <= 1.10 * linear_rmse(train, test)


def test_network_variants_are_ranked(result, matrix_rows):
    ranking = result(matrices.dense_variant_search).sort_values("rank_no")
    assert (
        list(ranking["rank_no"]) == [1, 2, 3, 4]
        and ranking["rmse"].is_monotonic_increasing
    )
    assert set(ranking["learning_rate"]) == {"0.001", "0.01"}
    sizes = set(zip(ranking["hidden_layers"], ranking["n_parameters"]))
    assert sizes == {("128-64-32", 11_777), ("128-64-32-16", 12_289)}
    assert ranking["rmse"].min() <= 1.05 * linear_rmse(*split(matrix_rows))


def test_network_learns_from_stream(result, rows):
    last_batch, (train, _) = result(streams.stream_dense_training).iloc[-1], split(rows)
    assert last_batch["examples_seen"] == len(train)
    assert (
        last_batch["rmse_after"]
        <= 1.10 * linear_rmse(train, train)
        < last_batch["mean_rmse"]
    )


def test_best_model_is_published_after_delivery(result, rows):
    report, (train, val) = result(deliveries.retrain_after_delivery).set_index(
        "model"
    ), split(rows)
    assert len(train) == report["n_train"]["current"] < report["n_train"]["candidate"]
    assert list(report.index[report["published"]]) == [report["rmse"].idxmin()]
    assert report["rmse"].max() <= 1.03 * linear_rmse(train, val)


@pytest.mark.parametrize("query", EMPTY_TABLE_QUERIES)
def test_empty_tables_produce_null_error_metrics(result_without_rows, query):
    actual = result_without_rows(query)
    assert len(actual) == EMPTY_TABLE_QUERIES[query]
    assert actual.filter(like="mse").isna().all(axis=None)
    assert not actual.filter(["best"]).any(axis=None)
