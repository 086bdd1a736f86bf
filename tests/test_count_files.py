import ast
import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from skytally.jobs import words as jobs
from skytally.operators import count_files
from skytally.sources import text_files
from skytally.sources.tables import read_table
from tests.support import (
    get_file_mtimes,
    make_lines_df,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    table,
    utc,
    read_output_lines,
)

COUNTS_SCHEMA = "word STRING, n BIGINT"
EDGE_CASE_WORDS = [
    "null",
    "it's",
    '"x"',
    "'\"",
    "a\\b",
    "\\",
    "\\n",
    "\\\\'",
    "a,",
    "('a',",
    "x\x85",
    " ",
    "ｖ",
    "🌊",
    "\\'" * 20_000,
]


@pytest.fixture
def text_folder(tmp_path):
    text_dir = tmp_path / "text"
    text_dir.mkdir()
    (text_dir / "a.txt").write_bytes(b"the sea  the\r\n\r\nSea\tthe\n")
    (text_dir / "b.txt").write_bytes(b"the end")
    return str(text_dir)


def test_tuple_files_contain_python_literals_and_round_trip(spark, output):
    words = [*EDGE_CASE_WORDS, "", "a\tb", " a, 1) ", "a\r\nb", "\\\n"]
    counts = sorted((word, 10**17 + i) for i, word in enumerate(words))
    text_files.write_tuple_counts(table(spark, counts, COUNTS_SCHEMA), output)
    assert sorted(map(ast.literal_eval, read_output_lines(output))) == counts
    assert f'("it\'s", {10**17 + 1})' in read_output_lines(output)
    assert collect_sorted_rows(text_files.read_tuple_counts(spark, output)) == counts


def test_tab_files_are_unquoted_and_globally_sorted_by_bytes(spark, output):
    counts = sorted((word, 2**40) for word in [*EDGE_CASE_WORDS, *map(str, range(300))])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        text_files.write_tab_counts(table(spark, counts, COUNTS_SCHEMA), output)
    assert len(list(Path(output).glob("part-*"))) > 1
    sorted_by_bytes = sorted(counts, key=lambda row: row[0].encode())
    assert read_output_lines(output) == [f"{word}\t{n}" for word, n in sorted_by_bytes]
    assert collect_sorted_rows(text_files.read_tab_counts(spark, output)) == counts


def test_text_round_trip_preserves_leading_byte_order_mark(spark):
    lines = [f"\ufeff{i}" for i in range(10)]
    with text_files.as_text_files(make_lines_df(spark, lines)) as text_dir:
        assert collect_sorted_rows(text_files.read_lines(spark, text_dir)) == [
            (line,) for line in lines
        ]


def test_read_tuple_counts_fails_on_malformed_line(spark, tmp_path):
    # The truncated line is synthetic test data.
    (tmp_path / "part-0").write_text("('a', 1)\n('b', \n")
    with pytest.raises(PySparkException, match="damaged count line"):
        text_files.read_tuple_counts(spark, str(tmp_path)).collect()


def test_tuple_lines_are_decoded_or_quarantined_with_raw_text(spark, output):
    valid_cases = {
        " \t('a', 007) ": ("a", 7),
        r"('\x41\\t\t\"', 1)": ('\\x41\\t\t"', 1),
        '("", 2)': ("", 2),
    }
    # These malformed lines are synthetic test data.
    malformed_lines = [
        "('a', 1)('b', 2)",
        "('a',1)",
        "('a', -1)",
        "('a\\', 1)",
        "('a', 1234567890123)",
        "\f",
    ]
    jobs.load_tuple_file(
        make_lines_df(spark, [*valid_cases, "", " \t", *malformed_lines]),
        output,
        max_digits=12,
    )
    decoded_df = spark.read.parquet(f"{output}/status=ok").select("word", "n")
    assert collect_sorted_rows(decoded_df) == sorted(valid_cases.values())
    quarantined_df = spark.read.parquet(f"{output}/status=malformed").select(
        "line_no", "line_text"
    )
    assert collect_sorted_rows(quarantined_df) == list(
        enumerate(malformed_lines, start=6)
    )


def test_ranking_uses_latest_count_and_breaks_ties_by_first_occurrence(spark, output):
    # The truncated last line is synthetic test data.
    lines = ["('z', 90)", "('a', 5)", "('m', 7)", "('z', 5)", "('b', 1)", "('z', 1"]
    ranked_df = jobs.rank_tuple_file(make_lines_df(spark, lines), output, k=3)
    assert collect_sorted_rows(ranked_df) == [(1, "m", 7), (2, "z", 5), (3, "a", 5)]
    assert collect_sorted_rows(spark.read.parquet(f"{output}/malformed")) == [
        (6, "('z', 1")
    ]


def test_merge_deduplicates_rows_and_sums_repeated_words(spark, output):
    # The negative count and the line without a word are synthetic test data.
    rows = [(1, 1, "a\t4000000000")] * 2 + [
        (1, 2, "a\t1"),
        (2, 1, "a\t2"),
        (2, 2, " b\t3"),
    ]
    rows += [(2, 3, "a\t-5"), (2, 4, "\t1")]
    totals_df = jobs.merge_tab_files(table(spark, rows, "tab_lines"), output)
    assert collect_sorted_rows(totals_df) == [(" b", 3, 1), ("a", 4000000003, 2)]
    assert read_output_lines(f"{output}/totals") == [" b\t3", "a\t4000000003"]
    assert collect_sorted_rows(spark.read.parquet(f"{output}/malformed")) == rows[-2:]


@pytest.mark.parametrize("chunk_lines", [1, 4, 1000])
def test_audit_checks_order_across_chunk_boundaries_and_malformed_lines(
    spark, chunk_lines
):
    rng = random.Random(7)
    # None represents a malformed line (synthetic test data).
    runs = {
        run_id: [rng.choice([*"abcdef", None, None, None]) for _ in range(80)]
        for run_id in (1, 2)
    }
    runs[3] = [None, None]
    rows = [
        (run_id, line_no, f"{word}\t2" if word else "no tab")
        for run_id, words in runs.items()
        for line_no, word in enumerate(words, start=1)
    ]
    expected = []
    for run_id, words in runs.items():
        valid_words = [word for word in words if word]
        n_out_of_order = sum(
            word <= previous for previous, word in zip(valid_words, valid_words[1:])
        )
        expected.append(
            (
                run_id,
                len(words),
                words.count(None),
                len(set(valid_words)),
                2 * len(valid_words),
                n_out_of_order,
            )
        )
    audit_df = count_files.audit_tab_runs(
        table(spark, rows + rows[::5], "tab_lines"), chunk_lines
    )
    assert collect_sorted_rows(audit_df) == expected


def test_audit_scans_input_once(spark, small_data):
    audit_df = count_files.audit_tab_runs(read_table(spark, small_data, "tab_lines"))
    assert audit_df.collect()
    final_plan, _ = get_physical_plan(audit_df).split("== Initial Plan ==")
    assert final_plan.count("FileScan") == 1


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_text("".join(f"{name}{i}\n" for i in range(1, 301)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 256}):
        per_file = collect_sorted_rows(
            text_files.read_numbered_lines(spark, str(tmp_path))
        )
        per_folder = collect_sorted_rows(
            text_files.read_numbered_lines(spark, str(tmp_path), per="folder")
        )
    assert len(per_file) == 600
    assert all(text == f"{source[-1]}{line_no}" for source, line_no, text in per_file)
    assert [row[1:] for row in per_folder] == list(
        enumerate((row[2] for row in per_file), start=1)
    )


@pytest.mark.parametrize("job", [jobs.count_to_tab_files, jobs.count_to_tuple_files])
def test_count_jobs_fail_if_output_exists(spark, text_folder, output, job):
    Path(output).mkdir()
    with pytest.raises(FileExistsError):
        job(spark, text_folder, output)


def test_ranking_recomputes_incomplete_counts_and_reuses_complete_ones(
    spark, text_folder, output
):
    jobs.count_and_rank(spark, text_folder, output)
    # Simulate an interrupted write.
    Path(output, "counts", "_SUCCESS").unlink()
    Path(output, "counts", "part-stale").write_text("('stale', 99)\n")
    expected = [(1, "the", 3), (2, "", 2)]
    assert (
        collect_sorted_rows(jobs.count_and_rank(spark, text_folder, output, k=2))
        == expected
    )
    assert len(list(Path(output, "_replaced").glob("counts-*/part-stale"))) == 1
    mtimes_before = get_file_mtimes(output)
    Path(text_folder).rename(f"{text_folder}-archived")
    assert (
        collect_sorted_rows(jobs.count_and_rank(spark, text_folder, output, k=2))
        == expected
    )
    assert get_file_mtimes(output) == mtimes_before
    with pytest.raises(ValueError, match="holds the counts of"):
        jobs.count_and_rank(spark, "other-text", output)


def test_word_totals_updates_are_idempotent_per_delivery_and_week(spark, output):
    sunday_night = utc(2024, 10, 20, 23, 59, 59)
    monday = utc(2024, 10, 21)
    text_df = table(
        spark, [(1, 1, "a b", sunday_night), (1, 2, "a", monday)], "text_lines"
    )
    late_text_df = table(
        spark, [(2, 1, "a", sunday_night), (2, 2, "c", utc(1, 1, 2))], "text_lines"
    )
    for _ in range(2):
        totals = jobs.WordTotals(spark, output)
        totals.start_from(
            table(spark, [(1, 1, "a\t10"), (1, 2, "old\t1")], "tab_lines")
        )
        totals.add_text(text_df, "october")
    totals.add_text(late_text_df, "stragglers")
    assert collect_sorted_rows(totals.table.read()) == [
        ("a", 10, 13, date(2024, 10, 21)),
        ("b", 0, 1, date(2024, 10, 14)),
        ("c", 0, 1, date(1, 1, 1)),
        ("old", 1, 1, None),
    ]
