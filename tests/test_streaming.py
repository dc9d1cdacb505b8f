"""Tests for streaming jobs with out-of-order rows, multiple micro-batches and crash recovery."""

from contextlib import suppress

import numpy as np
import pytest

from starcast.cli import STREAMS
from starcast.jobs import predict
from starcast.models.dense import DenseRegressor
from starcast.models.predictor import Predictor
from starcast.operators.frames import create_small_df
from starcast.plans import features_sql, streams, streams_sql
from starcast.session import settings
from starcast.sources.site import Site
from starcast.sources.tables import TABLE_SCHEMAS, table_path
from starcast.storage import files
from starcast.streaming.batches import (
    BatchStore,
    UpsertStore,
    run_available_now,
    read_stream,
)
from starcast.streaming.scoring import ItemModelScoring, PredictorScoring
from starcast.streaming.totals import BusinessRatingMeans
from starcast.streaming.training import DenseTraining
from tests.odd_site import make_edge_case_tables
from tests.support import (
    SimulatedStop,
    append_parquet_file,
    assert_same_rows,
    shuffle_and_split,
    collect_rows,
    run_sql,
    count_shuffle_read_rows,
    get_stage_metrics,
    stop,
)


def run_with_restarts(monkeypatch, data_dir, streamed_tables, run_stream):
    """Feed the streamed tables in three chunks and return the result of the final run.

    The run on the first chunk crashes just before its batch is published. The run on the second
    crashes just after, but before Spark commits it to the checkpoint. Both are then restarted.
    """
    tables = make_edge_case_tables()
    original_write_new = files.write_new
    for table in TABLE_SCHEMAS.keys() - streamed_tables:
        append_parquet_file(data_dir, table, tables[table])

    def make_failing_writer(after_commit):
        def write(spark, path, content):
            is_batch_commit = "/batches/_commits/" in path
            if after_commit or not is_batch_commit:
                original_write_new(spark, path, content)
            if is_batch_commit:
                stop()

        return write

    for chunk_index, writer in enumerate(
        [
            make_failing_writer(after_commit=False),
            make_failing_writer(after_commit=True),
            None,
        ]
    ):
        for table in streamed_tables:
            append_parquet_file(
                data_dir, table, shuffle_and_split(tables[table], 3)[chunk_index]
            )
        if writer:
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="SimulatedStop"
            ):
                patch.setattr(files, "write_new", writer)
                run_stream()
        result = run_stream()
    return result


@pytest.mark.parametrize(
    ("query", "streamed"),
    [
        (streams.stream_delivery_ingest, ["delivery_lines"]),
        (streams.stream_user_upsert, ["user_profiles"]),
        (streams.stream_business_activity, ["photos", "tips"]),
        (streams.stream_business_rating_means, ["train_ratings"]),
        (streams.stream_monthly_error, ["reviews"]),
        (streams.stream_word_count, ["tips"]),
        (streams.stream_score_item_cf, ["val_ratings"]),
    ],
)
def test_rows_are_processed_exactly_once(spark, tmp_path, monkeypatch, query, streamed):
    data_dir = str(tmp_path / "data")
    state_dir = str(tmp_path / "state")
    result = run_with_restarts(
        monkeypatch, data_dir, streamed, lambda: query(spark, data_dir, state_dir)
    )
    assert BatchStore(spark, state_dir).batches.numbers() == [0, 1, 2]
    expected = run_sql(data_dir, getattr(streams_sql, query.__name__.upper()))
    assert_same_rows(collect_rows(result), expected.fetchall())


def test_streaming_predictions_match_batch_predictions(
    spark, odd_dir, tmp_path, monkeypatch
):
    data_dir = str(tmp_path / "data")
    model_dir = str(tmp_path / "model")
    predict.train_model(spark, odd_dir, model_dir, predict.BOOSTED)
    job = PredictorScoring(spark, str(tmp_path / "state"))

    def run_stream():
        pairs = read_stream(spark, table_path(data_dir, "val_ratings"), "val_ratings")
        run_available_now(job.writer(pairs, model_dir))

    run_with_restarts(monkeypatch, data_dir, ["val_ratings"], run_stream)
    expected_df = Predictor.load(spark, model_dir).score(
        Site(spark, odd_dir).ratings("val")
    )
    assert_same_rows(collect_rows(job.read()), collect_rows(expected_df.drop("stars")))
    assert (
        job.store.appended("quarantine").count()
        == expected_df.where("NOT complete").count()
        > 0
    )


def test_restarts_do_not_affect_streaming_network_training(
    spark, odd_dir, tmp_path, monkeypatch
):
    data_dir = str(tmp_path / "data")
    restarted_job, baseline_job = (
        DenseTraining(spark, str(tmp_path / name), DenseRegressor((8,)))
        for name in ("stopped", "straight")
    )

    def run_stream(job):
        path = table_path(data_dir, "train_ratings")
        ratings = read_stream(spark, path, "train_ratings", files_per_batch=1)
        run_available_now(job.writer(ratings, Site(spark, odd_dir)))

    run_with_restarts(
        monkeypatch, data_dir, ["train_ratings"], lambda: run_stream(restarted_job)
    )
    run_stream(baseline_job)
    assert np.allclose(
        *(
            job.predictor().model.network.parameters
            for job in (restarted_job, baseline_job)
        )
    )
    expected_examples = (
        run_sql(odd_dir, features_sql.FEATURES_FULL)
        .df()
        .query("dataset == 'train'")
        .dropna()
    )
    progress = restarted_job.read().toPandas()
    assert list(progress["examples_seen"]) == list(progress["n_examples"].cumsum())
    assert len(progress) == 3 and progress["n_examples"].sum() == len(expected_examples)


def test_compaction_during_streaming_preserves_aggregates(spark, odd_dir, tmp_path):
    job = BusinessRatingMeans(spark, str(tmp_path))
    job.store.compact_every = 2
    path = table_path(odd_dir, "train_ratings")
    run_available_now(
        job.writer(read_stream(spark, path, "train_ratings", files_per_batch=1))
    )
    assert job.store.batches.current().notes["layers"] == [2]
    expected = run_sql(odd_dir, streams_sql.STREAM_BUSINESS_RATING_MEANS)
    assert_same_rows(collect_rows(job.read()), expected.fetchall())


def test_compaction_keeps_latest_rows_and_bounds_layer_count(spark, tmp_path):
    store = UpsertStore(spark, str(tmp_path), {"table": ["key"]}, compact_every=3)
    expected = {}
    for batch_id in range(8):
        changes = {batch_id % 3: batch_id, 10 + batch_id: None}
        expected |= changes
        with store.batches.publish(batch_id) as version:
            store.upsert(
                version,
                table=create_small_df(spark, changes.items(), "key int, value int"),
            )
        assert len(version.notes["layers"]) <= 3
        assert_same_rows(collect_rows(store.read("table")), list(expected.items()))


def test_full_compactions_become_less_frequent(spark, tmp_path):
    store = UpsertStore(spark, str(tmp_path), {})
    layers = []
    full_rewrites = 0
    for batch_id in range(5000):
        layers = [*layers[: store._n_kept(layers, batch_id)], batch_id]
        full_rewrites += len(layers) == 1
    assert full_rewrites <= 10 and len(layers) <= store.compact_every


@pytest.mark.parametrize("kind", [ItemModelScoring, BusinessRatingMeans])
def test_small_batch_does_not_shuffle_full_state(spark, medium_dir, tmp_path, kind):
    ratings = Site(spark, medium_dir).ratings("train")
    job = kind(spark, str(tmp_path))
    writer_args = []
    if kind is ItemModelScoring:
        writer_args = [str(tmp_path / "model")]
        ratings_path = table_path(medium_dir, "train_ratings")
        predict.train_item_model(spark, ratings_path, *writer_args, for_streams=True)
    stream_df = read_stream(
        spark, table_path(str(tmp_path), "train_ratings"), "train_ratings"
    )
    rows = collect_rows(ratings.dropna())
    shuffle_row_counts = []
    for batch in (rows, rows[:3], rows[3:6]):
        append_parquet_file(tmp_path, "train_ratings", batch)
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            query = (
                job.writer(stream_df, *writer_args).trigger(availableNow=True).start()
            )
            query.awaitTermination()
        shuffle_row_counts.append(
            count_shuffle_read_rows(get_stage_metrics(spark, str(query.runId)))
        )
    assert 0 < max(shuffle_row_counts[1:]) < len(rows) / 10 < shuffle_row_counts[0]


@pytest.mark.parametrize("query", STREAMS.values())
def test_stream_without_input_returns_empty_or_zero_results(spark, tmp_path, query):
    static_tables = {"business_profiles", "checkins"}
    if query is streams.stream_monthly_error:
        static_tables.add("user_profiles")
    elif query in (streams.stream_score_item_cf, streams.stream_score_boosted):
        static_tables = TABLE_SCHEMAS.keys() - {"val_ratings"}
    elif query is streams.stream_dense_training:
        static_tables = TABLE_SCHEMAS.keys() - {"train_ratings"}
    for table in static_tables:
        append_parquet_file(tmp_path, table, [])
    assert not any(map(any, query(spark, str(tmp_path)).collect()))


def test_reading_all_batches_opens_commit_records_only_for_ambiguous_batches(
    spark, tmp_path, monkeypatch
):
    store = BatchStore(spark, str(tmp_path))
    read_calls = []
    original_read_bytes = files.read_bytes
    for batch_id, should_fail in [
        (0, 0),
        (1, 1),
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 0),
        (5, 1),
    ]:
        with suppress(SimulatedStop), store.batches.publish(batch_id) as version:
            version.write(
                rows=create_small_df(
                    spark, [(batch_id, should_fail)], "batch int, stopped int"
                )
            )
            if should_fail:
                stop()
    monkeypatch.setattr(
        files,
        "read_bytes",
        lambda *args: read_calls.append(args) or original_read_bytes(*args),
    )
    assert sorted(collect_rows(store.appended("rows"))) == [
        (batch_id, 0) for batch_id in range(5)
    ]
    assert len(read_calls) == 2
