"""End-to-end tests for every CLI command, from input files to output files."""

import json
import random
import subprocess
import sys
from pathlib import Path

import pytest

import skytally
from skytally.cli import main
from skytally.jobs.words import WordTotals
from skytally.operators.catalogue_lines import RAW_COLUMNS
from skytally.plans.incidents import INCIDENTS_UPSERT_SQL
from skytally.sources.tables import FEATURE_KEYS, read_table, table_path
from tests.support import (
    assert_same_result,
    collect_sorted_rows,
    run_sql,
    utc,
    read_output_lines,
)


@pytest.fixture
def run(spark):
    def run_command(command, *args, **options):
        flags = [
            token
            for name, value in options.items()
            for token in (f"--{name}", str(value))
        ]
        assert main([command, *flags, *args]) == 0

    return run_command


@pytest.fixture
def write(tmp_path):
    def write_file(name, *lines):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
        return tmp_path / name

    return write_file


def test_failed_job_exits_with_non_zero_status(tmp_path):
    command = [
        "count-words",
        "--input",
        f"{tmp_path}/absent",
        "--output",
        f"{tmp_path}/out",
    ]
    result = subprocess.run(
        [sys.executable, "-m", "skytally", *command],
        cwd=Path(skytally.__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=120,
    )
    assert result.returncode == 1
    assert "count-words failed" in result.stderr


def test_tab_counts_are_written_audited_merged_and_updated(
    spark, run, write, tmp_path, small_data
):
    run("count-words", input=write("a.txt", "b a\tb"), output=tmp_path / "runs/1")
    run("count-words", input=write("b.txt", "b C"), output=tmp_path / "runs/2")
    runs_glob = tmp_path / "runs/*"
    run("audit-counts", input=runs_glob, output=tmp_path / "audit")
    audit_rows = collect_sorted_rows(spark.read.parquet(str(tmp_path / "audit")))
    assert [row[1:] for row in audit_rows] == [(2, 0, 2, 3, 0), (2, 0, 2, 2, 0)]
    run("merge-counts", input=runs_glob, output=tmp_path / "merged")
    assert read_output_lines(tmp_path / "merged/totals") == ["C\t1", "a\t1", "b\t3"]
    run("start-totals", input=runs_glob, table=tmp_path / "totals")
    text_path = table_path(small_data, "text_lines")
    snapshot_path = str(tmp_path / "snapshot")
    run(
        "add-text",
        input=text_path,
        table=tmp_path / "totals",
        delivery="october",
        snapshot=snapshot_path,
    )
    totals_df = spark.read.parquet(snapshot_path)
    assert collect_sorted_rows(totals_df.where("n_before > 1").select("word")) == [
        ("b",)
    ]
    assert totals_df.count() > 100


def test_tuple_counts_are_written_ranked_and_loaded(
    spark, run, write, tmp_path, capsys
):
    run(
        "top-words",
        input=write("a.txt", "sea sky sea"),
        output=tmp_path / "chain",
        top=1,
    )
    run(
        "rank-counts",
        input=tmp_path / "chain/counts",
        output=tmp_path / "ranked",
        top=1,
    )
    stdout = capsys.readouterr().out
    assert (stdout.count("sea"), stdout.count("sky")) == (2, 0)
    run("load-counts", input=tmp_path / "chain/counts", output=tmp_path / "loaded")
    loaded_df = spark.read.parquet(str(tmp_path / "loaded")).select("word", "n")
    assert collect_sorted_rows(loaded_df) == [("sea", 2), ("sky", 1)]


def test_commands_preserve_64_bit_counts(spark, run, write, tmp_path, capsys):
    counts = [("a", 12 * 10**9), ("b", 10**12), ("c", 9 * 10**18)]
    # The count that overflows BIGINT is synthetic test data.
    counts_with_overflow = [*counts, ("d", 2**63)]
    write("runs/1/part-0", *[f"{word}\t{n}" for word, n in counts_with_overflow])
    runs_glob = tmp_path / "runs/*"
    tuples_path = write("tuples", *counts_with_overflow)
    run("merge-counts", input=runs_glob, output=tmp_path / "merged")
    assert read_output_lines(tmp_path / "merged/totals") == [
        f"{word}\t{n}" for word, n in counts
    ]
    run("audit-counts", input=runs_glob, output=tmp_path / "audit")
    assert spark.read.parquet(str(tmp_path / "audit")).first().total == sum(
        n for _, n in counts
    )
    run("start-totals", input=runs_glob, table=tmp_path / "totals")
    totals_df = WordTotals(spark, str(tmp_path / "totals")).table.read()
    assert collect_sorted_rows(totals_df.select("word", "n")) == counts
    assert (
        spark.read.parquet(str(tmp_path / "totals/malformed")).first().line_text
        == f"d\t{2**63}"
    )
    run("rank-counts", input=tuples_path, output=tmp_path / "ranked", top=1)
    assert str(9 * 10**18) in capsys.readouterr().out
    run("load-counts", input=tuples_path, output=tmp_path / "loaded")
    loaded_df = spark.read.parquet(str(tmp_path / "loaded/status=ok"))
    assert collect_sorted_rows(loaded_df.select("word", "n")) == counts


def test_export_histogram_accepts_object_ids_with_any_id_flag(run, write, tmp_path):
    document = {
        "_id": {"$oid": "0" * 24},
        "cdatetime": {"$date": "2024-01-01T05:00:00Z"},
    }
    export_path = write(
        "export.json", json.dumps(document), '{"cdatetime": "1/1/24 5:30"}'
    )
    run("export-histogram", "--any-id", input=export_path, output=tmp_path / "hours")
    assert read_output_lines(tmp_path / "hours/histogram") == [
        '{"_id":{"hour":5},"N":2}'
    ]


def test_timestamp_format_supports_utc_offset(run, write, output):
    timestamps = ["2024-01-01T05:00:00+0100", "2024-01-01T04:00:00", "soon"]
    input_path = write(
        "times.json", *[json.dumps({"cdatetime": ts}) for ts in timestamps]
    )
    timestamp_format = "yyyy-MM-dd'T'HH:mm:ss[Z]"
    run(
        "hour-histogram",
        input=input_path,
        output=output,
        format="json",
        layout=timestamp_format,
    )
    assert read_output_lines(output) == [
        '{"_id":{"hour":4},"N":2}',
        '{"_id":{"hour":null},"N":1}',
    ]


def test_dump_and_restore_round_trip_through_files(
    spark, run, tmp_path, output, small_data
):
    run(
        "dump-incidents",
        input=table_path(small_data, "incidents"),
        output=tmp_path / "dump",
    )
    run("restore-incidents", input=tmp_path / "dump", output=output)
    histogram_total = sum(
        json.loads(line)["N"] for line in read_output_lines(f"{output}/histogram")
    )
    assert histogram_total == read_table(spark, small_data, "incidents").count()


def test_explain_loads_pruned_tree_and_predicts_both_classes(
    spark, run, tmp_path, output, small_data
):
    objects_path = table_path(small_data, "sky_objects")
    run("prune", models=small_data, input=objects_path, output=tmp_path / "pruned")
    run(
        "explain",
        "--model-id",
        "dt",
        models=tmp_path / "pruned",
        input=objects_path,
        output=output,
    )
    predictions_df = spark.read.parquet(output).select("prediction").distinct()
    assert collect_sorted_rows(predictions_df) == [("galaxy",), ("star",)]


def test_hour_histograms(spark, run, write, tmp_path, small_data, capsys):
    reports_path = table_path(small_data, "incident_reports")
    run("hour-histogram", input=reports_path, output=tmp_path / "lenient")
    assert "unreadable times: " in capsys.readouterr().out
    strict_args = [
        "hour-histogram",
        "--strict",
        "--input",
        reports_path,
        "--output",
        f"{tmp_path}/strict",
    ]
    assert main(strict_args) == 1
    export_path = write(
        "export.json", '{"_id": 1, "cdatetime": {"$date": "2024-01-01T05:00:00Z"}}'
    )
    run("export-histogram", input=export_path, output=tmp_path / "hours")
    assert read_output_lines(tmp_path / "hours/histogram") == [
        '{"_id":{"hour":5},"N":1}'
    ]
    run("load-export", input=export_path, output=tmp_path / "documents")
    assert (
        spark.read.parquet(str(tmp_path / "documents/status=ok")).first().time_kind
        == "date"
    )


def test_add_reports_upserts_into_incidents_table(
    spark, run, tmp_path, output, small_data
):
    collection_path = tmp_path / "collection"
    reports_path = table_path(small_data, "incident_reports")
    run(
        "start-incidents",
        input=table_path(small_data, "incidents"),
        table=collection_path,
    )
    run(
        "add-reports",
        input=reports_path,
        table=collection_path,
        batch="1",
        snapshot=output,
    )
    assert_same_result(
        spark.read.parquet(output), run_sql(INCIDENTS_UPSERT_SQL, small_data)
    )


def test_raw_files_are_loaded_split_and_classified(
    spark, run, write, tmp_path, small_data
):
    lines = [f"{i};1;{'0.5;' * 10}star" for i in range(40)]
    raw_path = write("raw.csv", ";".join(RAW_COLUMNS), *lines)
    run("load-catalogue", input=raw_path, output=tmp_path / "typed")
    run(
        "split",
        input=tmp_path / "typed/status=ok",
        output=tmp_path / "split",
        key="catalog_no",
    )
    run(
        "classify",
        models=small_data,
        input=tmp_path / "split",
        output=tmp_path / "classes",
    )
    classified_df = spark.read.parquet(str(tmp_path / "classes")).where(
        "prediction IS NOT NULL"
    )
    assert classified_df.count() == 40
    assert collect_sorted_rows(classified_df.select("split").distinct()) == [
        ("test",),
        ("train",),
    ]


def test_scoring_loads_models_saved_by_training(run, write, tmp_path, capsys):
    rng = random.Random(4)
    radii = [rng.random() for _ in range(300)]
    lines = [f"{r};{rng.randrange(9)};{'star' if r < 0.4 else 'galaxy'}" for r in radii]
    catalogue_path = write("objects.csv", "expRad_u;i;type", *lines)
    run("train-tree", input=catalogue_path, output=tmp_path / "tree")
    assert "test AUC: " in capsys.readouterr().out
    run(
        "select-models",
        input=catalogue_path,
        output=tmp_path / "models",
        depths=2,
        bins=8,
    )
    run(
        "retrain",
        input=catalogue_path,
        registry=tmp_path / "registry",
        depths=2,
        bins=8,
    )
    run("deploy", models=tmp_path / "registry/000001", output=tmp_path / "deployed")
    request = {"expRad_u": 0.1, "i": 3}
    for models_dir, input_format, indent in [
        ("models", "files", 4),
        ("deployed", "lines", None),
    ]:
        input_path = write(f"{input_format}.json", json.dumps(request, indent=indent))
        output_dir = tmp_path / input_format
        run(
            "score",
            models=tmp_path / models_dir,
            input=input_path,
            output=output_dir,
            format=input_format,
        )
        assert [
            json.loads(line)["prediction"] for line in read_output_lines(output_dir)
        ] == ["star"]


def test_rescore_updates_stored_predictions_for_new_model(
    spark, run, tmp_path, output, small_data
):
    requests_path = table_path(small_data, "score_requests")
    common_options = {
        "models": small_data,
        "input": requests_path,
        "table": tmp_path / "answers",
    }
    run("rescore", "--model-id", "dt", revision=1, **common_options)
    run("rescore", revision=2, snapshot=output, **common_options)
    change_kinds_df = spark.read.parquet(output).select("change_kind").distinct()
    assert collect_sorted_rows(change_kinds_df) == [("changed",), ("kept",)]


def test_model_selection_requires_input_and_output():
    with pytest.raises(SystemExit, match="2"):
        main(["select-models", "--input", "objects.csv"])


def test_stream_processes_backlog_and_resumes_without_duplicates(
    spark, run, tmp_path, output, small_data
):
    requests_df = read_table(spark, small_data, "score_requests")
    requests_df.write.parquet(str(tmp_path / "inbox"))
    for _ in range(2):
        run(
            "stream",
            "answer-log",
            input=tmp_path / "inbox",
            output=output,
            models=small_data,
        )
    assert len(read_output_lines(f"{output}/answers")) == requests_df.count()


def test_json_request_stream_resumes_after_model_change(run, write, output, small_data):
    # The requests are synthetic test data.
    request = json.dumps(dict.fromkeys(FEATURE_KEYS, 0.5), indent=4)
    common_options = {"output": output, "models": small_data, "format": "files"}
    input_dir = write("inbox/1.json", request).parent
    run("stream", "answer-log", "--model-id", "dt", input=input_dir, **common_options)
    write("inbox/2.json", request)
    write("inbox/3.json", request[:-1])
    run("stream", "answer-log", input=input_dir, **common_options)
    responses = map(json.loads, read_output_lines(f"{output}/answers"))
    outcomes = sorted(
        (response["model_id"], "prediction" in response) for response in responses
    )
    assert outcomes == [("dt", True), ("rf", False), ("rf", True)]


def test_text_stream_resumes_after_restart(spark, run, write, tmp_path, output):
    common_options = {
        "input": write("inbox/a.txt", "sea sky").parent,
        "output": output,
        "format": "text",
    }
    run("stream", "word-counts", **common_options)
    write("inbox/2001-02-03/b.txt", "sea")
    run("stream", "word-counts", snapshot=tmp_path / "counts", **common_options)
    sea_row, sky_row = collect_sorted_rows(spark.read.parquet(str(tmp_path / "counts")))
    assert (sea_row[:3], sky_row[:2]) == (("sea", 2, utc(2001, 2, 3)), ("sky", 1))


def test_named_query_result_is_written_as_parquet(spark, run, output, small_data):
    run("query", "event_hour_histogram", data=small_data, output=output)
    assert spark.read.parquet(output).columns == ["rank", "hour", "n"]
