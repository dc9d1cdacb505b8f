"""End-to-end tests for the CLI commands, from raw files to published outputs."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starcast.cli import main
from starcast.models.predictor import Predictor
from starcast.plans.predictions import linear_baseline
from starcast.sources.entities import ENTITY_FILES
from starcast.sources.tables import table_path
from starcast.storage.versions import VersionedFolder


def csv_line(row):
    return ",".join("" if value is None else str(value) for value in row.values())


@pytest.fixture(scope="module")
def raw(small_dir, tmp_path_factory):
    """Export the small test tables as raw input files and return their directory."""
    raw_dir = tmp_path_factory.mktemp("raw")

    def export_table(table, file_name, serialize):
        rows = pq.read_table(table_path(small_dir, table)).to_pylist(
            maps_as_pydicts="strict"
        )
        rows.sort(key=lambda row: row.pop("file_pos", 0))
        (raw_dir / file_name).write_text("".join(f"{serialize(row)}\n" for row in rows))

    for table, file in ENTITY_FILES.items():
        export_table(table, file.file_name, lambda row: json.dumps(row, default=str))
    for table in ("train_ratings", "val_ratings"):
        export_table(table, f"{table}.csv", csv_line)
    for table in ("matrix_train", "matrix_labels", "matrix_test"):
        export_table(table, f"{table}.txt", lambda row: row["line"])
    return raw_dir


@pytest.fixture
def run(spark, capsys):
    """Provide a CLI runner that returns the last stdout line as parsed JSON, or stderr on failure."""

    def run_command(*args, status=0):
        assert main(list(map(str, args))) == status
        captured = capsys.readouterr()
        return captured.err if status else json.loads(captured.out.splitlines()[-1])

    return run_command


def parse_prediction_rows(summary):
    (file,) = Path(summary["published"], "predictions").glob("*.csv")
    header, *lines = file.read_text().splitlines()
    assert header == "user_id, business_id, prediction"
    return [
        (u, b, pytest.approx(float(p)))
        for u, b, p in (line.split(",") for line in lines)
    ]


def test_predictions_from_raw_files_match_parquet_tables(
    spark, run, raw, small_dir, tmp_path
):
    pairs = raw / "val_ratings.csv"
    summary = run(
        "predict", raw, pairs, tmp_path, "--method", "linear", "--single-file"
    )
    expected = (
        linear_baseline(spark, small_dir).dropna().orderBy("file_pos").drop("file_pos")
    )
    assert parse_prediction_rows(summary) == expected.collect()
    assert (
        VersionedFolder(spark, str(tmp_path)).current().read("quarantine").count() > 0
    )
    assert run("evaluate", tmp_path, pairs)["rmse"] == pytest.approx(summary["rmse"])


def test_saved_model_scores_pairs_without_stars_or_header(
    run, raw, small_dir, tmp_path
):
    run("train", small_dir, tmp_path / "model", "--method", "dense-business-only")
    business = json.loads((raw / "business.json").read_text().splitlines()[-1])[
        "business_id"
    ]
    (tmp_path / "pairs.csv").write_text(f"anyone,{business}\nanyone,unknown\n")
    score_args = (
        "score",
        tmp_path / "model",
        tmp_path / "pairs.csv",
        tmp_path / "out",
        "--single-file",
    )
    assert [row[1] for row in parse_prediction_rows(run(*score_args))] == [business]
    assert [
        row[1] for row in parse_prediction_rows(run(*score_args, "--fill-missing"))
    ] == [business, "unknown"]
    assert "can't be scored" in run(*score_args, "--strict", status=1)


def test_item_based_predictions_require_only_rating_files(run, raw, tmp_path):
    summary = run(
        "predict-items", raw / "train_ratings.csv", raw / "val_ratings.csv", tmp_path
    )
    assert summary["n_scored"] == summary["n_pairs"] > 0


def test_failed_runs_publish_nothing(spark, run, raw, small_dir, tmp_path):
    ratings = raw / "train_ratings.csv"
    pairs = raw / "val_ratings.csv"
    assert "can't be used" in run(
        "predict", small_dir, pairs, tmp_path, "--strict", status=1
    )
    assert "can't be used" in run(
        "predict-items", ratings, pairs, tmp_path, "--strict", status=1
    )
    assert "no finished version" in run("score", tmp_path, pairs, tmp_path, status=1)
    assert "no query" in run("query", "words.nothing", small_dir, tmp_path, status=1)
    assert VersionedFolder(spark, str(tmp_path)).latest() is None


def test_trains_network_from_matrix_files(run, raw, tmp_path):
    files = [raw / f"matrix_{name}.txt" for name in ("train", "labels", "test")]
    files.append(raw / "val_ratings.csv")
    report = run("evaluate-matrices", *files, tmp_path / "once")
    epoch = run("train-matrices", *files, tmp_path / "resumable", "--epochs", 1)
    assert epoch["examples_seen"] == report["n_train"]
    assert epoch["rmse"] == pytest.approx(report["rmse"])
    assert "bad or unpaired" in run(
        "evaluate-matrices", *files, tmp_path, "--strict", status=1
    )


def test_table_commands_publish_versions(run, raw, small_dir, tmp_path):
    delivery_path = table_path(small_dir, "delivery_lines")
    commands = {
        "words": ("count-words", raw / "matrix_labels.txt"),
        "quarantine": ("load-delivery", delivery_path),
        "users": ("apply-delivery", "users", raw, delivery_path),
        "months": ("stream", "monthly-error", small_dir),
        "result": ("query", "profiles.tips_per_user", raw),
    }
    for table, command in commands.items():
        assert list(
            Path(run(*command, tmp_path / table)["published"], table).glob("*.parquet")
        )


def test_csv_output_is_complete_and_never_overwritten(run, raw, tmp_path):
    csv_path = tmp_path / "named" / "output.csv"
    command = (
        "predict-items",
        raw / "train_ratings.csv",
        raw / "val_ratings.csv",
        tmp_path,
    )
    summary = run(*command, "--single-file", "--csv", csv_path)
    (published_path,) = Path(summary["published"], "predictions").glob("*.csv")
    assert "exists already" in run(*command, "--csv", csv_path, status=1)
    assert csv_path.read_text() == published_path.read_text()
    assert list(csv_path.parent.glob("[!.]*")) == [csv_path]


def test_checkin_time_accepts_object_list_or_string(spark, run, tmp_path):
    time_values = {
        "object": {"Mon-1": 2},
        "list": [{"at": 1}, None],
        "string": "é😀,",
        "empty": "",
    }
    lines = "".join(
        json.dumps({"business_id": i, "time": t}) + "\n" for i, t in time_values.items()
    )
    for name in ("business.json", "checkin.json"):
        (tmp_path / name).write_text(lines)
    published = run("query", "steps.checkin_slots", tmp_path, tmp_path / "out")[
        "published"
    ]
    slots = dict(spark.read.parquet(f"{published}/result").collect())
    assert slots == {"object": 1, "list": 2, "string": 3, "empty": 0}


def test_rating_file_paths_can_be_overridden(spark, run, small_dir, tmp_path):
    (tmp_path / "learn.txt").write_text("u,a,1\n")
    (tmp_path / "judge.txt").write_text("u,b,2\n")
    path_args = (
        "--ratings",
        tmp_path / "learn.txt",
        "--val-ratings",
        tmp_path / "judge.txt",
    )
    summary = run(
        "query",
        "steps.ratings_without_headers",
        small_dir,
        tmp_path / "out",
        *path_args,
    )
    result_df = spark.read.parquet(f"{summary['published']}/result").select(
        "dataset", "business_id"
    )
    assert dict(result_df.collect()) == {"train": "a", "val": "b"}
    export_dir = run("export-matrices", small_dir, tmp_path / "matrices", *path_args)[
        "published"
    ]
    assert spark.read.text(f"{export_dir}/train_matrix").isEmpty()
    assert not linear_baseline(spark, small_dir).dropna().isEmpty()


def test_features_and_hyperparameters_are_configurable(spark, run, small_dir, tmp_path):
    train_args = ("train", small_dir, tmp_path)
    network_args = ("--layers", "8,4", "--learning-rate", 0.01, "--epochs", 2)
    run(*train_args, "--features", "f_variance", "f_index", *network_args)
    predictor = Predictor.load(spark, str(tmp_path))
    assert predictor.features.names[10:] == ("f_index", "f_variance")
    assert predictor.model.network.sizes == (12, 8, 4, 1)
    run(*train_args, "--method", "boosted", "--trees", 2, "--depth", 1)
    assert [
        tree.depth for tree in Predictor.load(spark, str(tmp_path)).model.trees.trees
    ] == [1, 1]
    assert "no setting n_trees" in run(*train_args, "--trees", 2, status=1)


def test_split_reviews_output_is_valid_input_for_other_commands(run, tmp_path):
    # Synthetic reviews: three users rate the same three businesses, and another rates a fourth.
    pairs = [(user, business) for user in "uvw" for business in "123"] + [("x", "4")]
    reviews = [
        {
            "user_id": u,
            "business_id": b,
            "stars": int(b),
            "posted_at": f"2021-01-0{b} 12:00:00",
        }
        for u, b in pairs
    ]
    (tmp_path / "reviews.json").write_text(
        "".join(json.dumps(review) + "\n" for review in reviews)
    )
    train, val, core = (tmp_path / name for name in ("train", "val", "core"))
    run("split-reviews", tmp_path / "reviews.json", train, val)
    run("extract-core", train, core, "--min-user", 2, "--min-business", 3)
    summary = run("predict-items", core, val, tmp_path / "out", "--single-file")
    assert sorted(parse_prediction_rows(summary)) == [
        (user, "3", 1.5) for user in "uvw"
    ]
