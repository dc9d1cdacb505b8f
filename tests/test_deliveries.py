"""Tests for stored tables and published models across replays, crashes and multiple deliveries."""

import pytest
from pyspark.sql.functions import expr

from starcast.jobs import deliveries
from starcast.jobs.retraining import INITIAL, ModelStore
from starcast.models.linear import LeastSquares
from starcast.models.predictor import Predictor
from starcast.plans import deliveries_sql as sql
from starcast.sources.site import Site
from starcast.sources.tables import read_table
from starcast.storage import files
from tests.support import (
    SimulatedStop,
    assert_same_rows,
    create_delivery_df,
    collect_rows,
    run_sql,
    stop,
    write_tables,
)

# These columns describe only the latest delivery, so they differ when a delivery is split in two.
DELIVERY_METADATA_COLUMNS = {"action", "previous_similarity"}


@pytest.fixture
def lines(spark, odd_dir):
    return read_table(spark, odd_dir, "delivery_lines")


@pytest.mark.parametrize(
    ("kind", "table", "expected_sql"),
    [
        (deliveries.BusinessTable, "businesses", sql.MERGE_BUSINESS_DELIVERY),
        (deliveries.UserTable, "users", sql.MERGE_USER_DELIVERY),
        (
            deliveries.BusinessFeatureTables,
            "business_features",
            sql.REFRESH_BUSINESS_FEATURES,
        ),
        (deliveries.UserFeatureTables, "user_features", sql.REFRESH_USER_FEATURES),
        (deliveries.SimilarityTables, "similarities", sql.REFRESH_ITEM_SIMILARITY),
    ],
    ids=["businesses", "users", "business features", "user features", "similarities"],
)
def test_split_and_replayed_delivery_matches_single_delivery(
    spark, odd_dir, lines, tmp_path, kind, table, expected_sql
):
    first_half_expr = "ntile(2) OVER (PARTITION BY entity ORDER BY file_pos) = 1"
    flagged_df = lines.withColumn("early", expr(first_half_expr))
    first_df = flagged_df.filter("early").drop("early")
    second_df = flagged_df.filter("NOT early").drop("early")
    tables = kind(spark, str(tmp_path))
    tables.create(Site(spark, odd_dir))
    for batch_df in (first_df, second_df, first_df.repartition(3), second_df):
        version = tables.apply(batch_df)
    assert version.number == 3
    expected = run_sql(odd_dir, expected_sql)
    columns = [
        name for name in expected.columns if name not in DELIVERY_METADATA_COLUMNS
    ]
    actual = version.read(table).select(columns)
    assert_same_rows(collect_rows(actual), expected.select(*columns).fetchall())


def test_upsert_updates_existing_row_even_with_infinite_stars(spark, tmp_path):
    existing = {"business_profiles": [(1, "b", "name", None, 7, None)]}
    tables = deliveries.BusinessTable(spark, str(tmp_path / "state"))
    tables.create(Site(spark, write_tables(tmp_path, existing)))
    line = '{"business_id": "b", "stars": 1e999, "review_count": 7}'
    merged = tables.apply(create_delivery_df(spark, [("business", line)])).read(
        "businesses"
    )
    assert collect_rows(merged) == [("b", float("inf"), 7, "updated")]


def test_crash_leaves_table_unchanged_and_retry_succeeds(
    spark, odd_dir, lines, tmp_path, monkeypatch
):
    tables = deliveries.BusinessTable(spark, str(tmp_path))
    original_rows = collect_rows(tables.create(Site(spark, odd_dir)).read("businesses"))
    with monkeypatch.context() as patch, pytest.raises(SimulatedStop):
        patch.setattr(files, "write_new", stop)
        tables.apply(lines)
    assert_same_rows(
        collect_rows(tables.versions.current().read("businesses")), original_rows
    )

    version = tables.apply(lines)
    expected_merged = run_sql(odd_dir, sql.MERGE_BUSINESS_DELIVERY)
    expected_rejected = run_sql(
        odd_dir, f"FROM ({sql.DELIVERY_QUARANTINE}) WHERE entity = 'business'"
    )
    assert_same_rows(
        collect_rows(version.read("businesses")), expected_merged.fetchall()
    )
    assert_same_rows(
        collect_rows(version.read("quarantine")), expected_rejected.fetchall()
    )


def test_publishes_only_improved_models_and_restart_skips_refit(
    spark, small_dir, tmp_path, monkeypatch
):
    site = Site(spark, small_dir)
    val_rows = site.ratings("val").dropna().collect()
    # Synthetic deliveries: one repeats the validation ratings and the other inverts them.
    accurate_df = create_delivery_df(
        spark, [("rating", f"{u},{b},{stars}") for _, u, b, stars in val_rows]
    )
    inverted_rows = [("rating", f"{u},{b},{6 - stars}") for _, u, b, stars in val_rows]
    inverted_df = create_delivery_df(spark, inverted_rows * 3)
    store = ModelStore(spark, str(tmp_path), LeastSquares())

    def get_published_model(report):
        return report.filter("published").first()["model"]

    with monkeypatch.context() as patch, pytest.raises(SimulatedStop):
        patch.setattr(ModelStore, "_switch", stop)
        store.retrain(site, accurate_df)
    assert store.published_name() == INITIAL
    with monkeypatch.context() as patch:
        patch.setattr(LeastSquares, "fit", stop)
        assert get_published_model(store.retrain(site, accurate_df)) == "candidate"
    assert store.published_name() == deliveries.fingerprint(accurate_df)

    assert get_published_model(store.retrain(site, inverted_df)) == "current"
    assert store.published_folder() == store.model_folder(
        deliveries.fingerprint(accurate_df)
    )
    assert (
        Predictor.load(spark, store.model_folder(INITIAL)).model.kind == "least_squares"
    )
