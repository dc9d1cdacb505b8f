"""Tests for reading and writing raw files. All test data, valid or corrupt, is synthetic."""

import gzip
from dataclasses import replace
from pathlib import Path

import pytest

from starcast.errors import BadInputError, ConcurrentWriteError
from starcast.features import businesses
from starcast.jobs.deliveries import load_delivery
from starcast.jobs.evaluation import evaluate_prediction_file
from starcast.jobs.words import count_words_in_files
from starcast.session import settings
from starcast.sources.delivery import read_delivery
from starcast.sources.entities import ENTITY_FILES
from starcast.sources.lines import read_lines
from starcast.sources.matrix import align_labels, read_labels, read_matrix
from starcast.sources.predictions import (
    export_predictions,
    publish_predictions,
    read_predictions,
)
from starcast.sources.ratings import read_ratings
from starcast.sources.site import Site
from tests.support import (
    assert_same_rows,
    create_delivery_df,
    create_ratings_df,
    collect_rows,
    run_with_stage_metrics,
)

HEADER = "user_id, business_id, prediction\n"


def write(folder, name, content):
    (folder / name).write_bytes(content.encode())
    return str(folder / name)


def test_read_lines_preserves_order_across_splits_and_files(spark, tmp_path):
    lines = [f"line {i}" * (i % 4) for i in range(900)]
    first, second, third = ("\n".join(lines[i : i + 300]) + "\n" for i in (0, 300, 600))
    write(tmp_path, "part-2.txt", third.replace("\n", "\r\n"))
    write(tmp_path, "part-0.txt", first)
    (tmp_path / "part-1.txt.gz").write_bytes(gzip.compress(second.encode()))
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.files.openCostInBytes": "0",
    }
    with settings(spark, small_split_conf):
        lines_df = read_lines(spark, str(tmp_path))
    assert sorted(collect_rows(lines_df.select("row_no", "line"))) == list(
        enumerate(lines, 1)
    )


def test_read_ratings_drops_all_headers_and_treats_quotes_as_literals(spark, tmp_path):
    content = (
        'user_id,business_id,stars\n"u,1",b\nuser_id\nu,b\n,b, 4 ,extra\n\nu,b,nan\n'
    )
    assert sorted(
        collect_rows(read_ratings(spark, write(tmp_path, "ratings.csv", content)))
    ) == [
        (1, '"u', '1"', None),
        (2, "u", "b", None),
        (3, None, "b", 4.0),
        (4, None, None, None),
        (5, "u", "b", None),
    ]


VALID_FIELDS = '"stars": 1, "review_count": 9'
INVALID_LINES = {
    **dict.fromkeys(['{"business_id": "a", "sta', "", "[]", "null"], "malformed"),
    f'{{"business_id": "t", {VALID_FIELDS}}}{{"business_id": "lost", {VALID_FIELDS}}}': "malformed",
    f'{{"business_id": 123, {VALID_FIELDS}}}': "bad_value",
    f'{{"business_id": {{"x": 1}}, {VALID_FIELDS}}}': "bad_value",
    '{"business_id": "a", "stars": "many"}': "bad_value",
    '{"stars": 1}': "missing_key",
}


def test_entity_reader_allows_missing_values_and_quarantines_invalid_lines(
    spark, tmp_path
):
    valid_lines = [
        '{"business_id":"a","stars":1,"review_count":9}',
        '{"stars": 2, "business_id": "a"}',
    ]
    write(tmp_path, "business.json", "\n".join([*valid_lines, *INVALID_LINES]))
    site = Site(spark, str(tmp_path))
    assert collect_rows(businesses.attributes(site.table("business_profiles"))) == [
        ("a", 2.0, None, 2)
    ]
    expected = [
        ("business.json", i, *line_and_reason)
        for i, line_and_reason in enumerate(INVALID_LINES.items(), 3)
    ]
    assert_same_rows(collect_rows(site.unreadable_lines()), expected)


@pytest.mark.parametrize("line", [*list(INVALID_LINES)[4:7], '{"business_id": "m"}'])
def test_strict_mode_accepts_nulls_but_rejects_invalid_or_incomplete_lines(
    spark, tmp_path, line
):
    line_with_null = '{"business_id": "n", "stars": null, "review_count": 1}'
    write(tmp_path, "business.json", f"{line_with_null}\n{line}")
    with pytest.raises(BadInputError, match="'file_pos': 2"):
        Site(spark, str(tmp_path), strict=True).table("business_profiles")


def test_entity_schema_can_be_overridden(spark, tmp_path):
    write(tmp_path, "checkin.json", '{"business_id": "a", "time": ["Mon-1", "Tue-2"]}')
    checkins_spec = replace(
        ENTITY_FILES["checkins"], schema="business_id string, time array<string>"
    )
    site = Site(spark, str(tmp_path), {"checkins": checkins_spec})
    assert collect_rows(businesses.checkin_slots(site.table("checkins"))) == [("a", 2)]


def test_counts_words_in_directory_of_text_files(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("texts")
    write(input_dir, "one.txt", "a  b\n\n")
    write(input_dir, "two.txt", "A a")
    output = count_words_in_files(
        spark, str(input_dir), str(tmp_path_factory.mktemp("words"))
    )
    assert dict(output.read("words").collect()) == {"a": 2, "b": 1, "A": 1, "": 2}


def publish(spark, folder, rows, single_file=False):
    scored_df = (
        create_ratings_df(spark, rows)
        .selectExpr("*", "stars AS prediction")
        .repartition(4)
    )
    version = publish_predictions(scored_df, str(folder), single_file=single_file)
    files = sorted(Path(version.path("predictions")).glob("*.csv"))
    return version, [file.read_text() for file in files]


def test_publish_predictions_writes_ids_verbatim_and_quarantines_invalid_rows(
    spark, tmp_path
):
    duplicate_row = ("#u", ' "b" ', 4.5)
    valid_rows = [
        duplicate_row,
        ("a\\", 'b"', 1e-05),
        ("\x00", "é", -1.0),
        duplicate_row,
    ]
    invalid_ids = [(None, "b"), ("", "b"), ("u", "a,b"), ("u\n", "b")]
    invalid_rows = [("u", "b", None), *((*pair, 1.0) for pair in invalid_ids)]
    version, contents = publish(
        spark, tmp_path, invalid_rows + valid_rows, single_file=True
    )
    assert contents == [
        HEADER + '#u, "b" ,4.5\na\\,b",1.0E-5\n\x00,é,-1.0\n#u, "b" ,4.5\n'
    ]
    reasons = [
        row["reason"] for row in version.read("set_aside").orderBy("file_pos").collect()
    ]
    assert reasons == ["no_prediction"] + ["unwritable_id"] * 4


def test_prediction_part_files_are_read_back_in_input_order(spark, tmp_path):
    rows = [(f"u{i % 7}", f"b{i % 11}", i / 7) for i in range(400)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        _, parts = publish(spark, tmp_path, rows)
    assert len(parts) > 1 and all(content.startswith(HEADER) for content in parts)
    expected = [(i, *row) for i, row in enumerate(rows, 1)]
    assert sorted(collect_rows(read_predictions(spark, str(tmp_path)))) == expected


@pytest.mark.parametrize("n_rows", [0, 400])
def test_export_concatenates_part_files_in_order_without_spark_tasks(
    spark, tmp_path, n_rows
):
    rows = [(f"é{i % 7}", f"b{i % 11}", i / 4) for i in range(n_rows)]
    export_path = tmp_path / "all.csv"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        version, parts = publish(spark, tmp_path / "out", rows)
    assert len(parts) > 1 or not rows
    stages = run_with_stage_metrics(
        spark, lambda: export_predictions(version, str(export_path))
    )
    with pytest.raises(ConcurrentWriteError):
        export_predictions(version, str(export_path))
    assert export_path.read_text() == HEADER + "".join(
        f"{u},{b},{stars}\n" for u, b, stars in rows
    )
    assert not list(tmp_path.glob("starcast-*"))
    assert not stages


def test_header_is_written_for_empty_predictions(spark, tmp_path):
    assert publish(spark, tmp_path, [])[1] == [HEADER]


def test_evaluation_averages_duplicate_predictions_and_counts_duplicate_ratings(
    spark, tmp_path
):
    predictions_path = write(
        tmp_path, "predicted.csv", HEADER + "u,a,3\nu,a,5\n" + HEADER + "u,c,1\n"
    )
    ratings_path = write(
        tmp_path, "true.csv", "u,a,5\nu,a,5\nu,a,2\nu,a,\nU,a,4\n,a,4\n"
    )
    report = evaluate_prediction_file(spark, predictions_path, ratings_path)
    assert_same_rows(collect_rows(report), [(3, 3, 1, 2**0.5)])


def test_invalid_matrix_lines_preserve_alignment_and_fail_in_strict_mode(
    spark, tmp_path
):
    matrix_path = write(tmp_path, "x.txt", "1,2\n3\n5,6,rest\n7,8\n9,0\n")
    matrix = read_matrix(spark, matrix_path, ["x", "y"])
    labels = read_labels(spark, write(tmp_path, "y.txt", "1\n2\nNone\n4.5\n"))
    aligned_df = align_labels(matrix, labels)
    assert sorted(
        collect_rows(aligned_df.select("row_no", "x", "label", "status"))
    ) == [
        (1, 1.0, 1.0, "ok"),
        (2, None, 2.0, "bad_features"),
        (3, 5.0, None, "bad_label"),
        (4, 7.0, 4.5, "ok"),
        (5, 9.0, None, "unpaired"),
    ]
    bad_lines = aligned_df.selectExpr("coalesce(bad_line, bad_label_line)").dropna()
    assert sorted(collect_rows(bad_lines)) == [("3",), ("None",)]
    with pytest.raises(BadInputError, match="'row_no': 2"):
        read_matrix(spark, matrix_path, ["x", "y"], strict=True)
    with pytest.raises(BadInputError, match="differ in length"):
        align_labels(matrix, labels, strict=True)


def test_read_delivery_accepts_directory_of_raw_files(spark, tmp_path):
    write(tmp_path, "photo-2.json", "second\n")
    write(tmp_path, "photo-1.json", "first\n\n")
    write(tmp_path, "rating.csv", "u,b,4")
    assert sorted(collect_rows(read_delivery(spark, str(tmp_path)))) == [
        (1, "photo", "first"),
        (2, "photo", ""),
        (3, "photo", "second"),
        (4, "rating", "u,b,4"),
    ]


def test_load_delivery_writes_typed_tables_quarantine_and_report(spark, tmp_path):
    outcomes = {
        ("tip", '{"user_id": "u", "business_id": "b"}'): "accepted",
        ("tip", '{"user_id": 1}'): "missing_field",
        ("tip", '{"user_id": 1, "business_id": "b"}'): "bad_value",
        ("tip", '{"user_id": "u", "business_id": "b",}'): "malformed",
        ("tip", " "): "blank",
        ("tips", " "): "unknown_entity",
        ("rating", "user_id,business_id"): "header",
    }
    version = load_delivery(create_delivery_df(spark, outcomes), str(tmp_path))
    assert collect_rows(version.read("tip")) == [(0, "u", "b", None)]
    assert version.read("business").dtypes[-1] == ("open_days", "int")
    rejected = [
        (*line, outcome)
        for line, outcome in outcomes.items()
        if outcome not in ("accepted", "header")
    ]
    assert_same_rows(
        collect_rows(version.read("quarantine").drop("file_pos")), rejected
    )
    counts = [(entity, outcome, 1) for (entity, _), outcome in outcomes.items()]
    assert_same_rows(collect_rows(version.read("report")), counts)

    with pytest.raises(BadInputError):
        load_delivery(create_delivery_df(spark, outcomes), str(tmp_path), strict=True)
    assert (
        load_delivery(
            create_delivery_df(spark, outcomes), str(tmp_path), ["rating"], True
        ).number
        == 2
    )
