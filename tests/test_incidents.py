import json
import math
from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

import pytest
from pyspark.errors import PySparkException

from skytally.jobs import incidents as jobs
from skytally.operators import histograms
from skytally.operators.incidents import decode_export
from skytally.plans import incidents as queries
from tests.support import (
    make_lines_df,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    table,
    utc,
    read_output_lines,
)

VALID_TIMESTAMPS = {
    "2024-02-29": utc(2024, 2, 29),
    "2024-01-01 05:00:00": utc(2024, 1, 1, 5),
    "2024-01-01T23:30:00.123Z": utc(2024, 1, 1, 23, 30, 0, 123_000),
    "2024-01-01T23:30:00-02:00": utc(2024, 1, 2, 1, 30),
    "2024-01-01 00:10:00.500+05:45": utc(2023, 12, 31, 18, 25, 0, 500_000),
    "2024-10-06T02:30:00": utc(2024, 10, 6, 2, 30),
    "1969-12-31T23:59:59.999": utc(1969, 12, 31, 23, 59, 59, 999_000),
    "1/2/06 7:05": utc(2006, 1, 2, 7, 5),
    "12/31/69 15:42": utc(2069, 12, 31, 15, 42),
}
# Synthetic malformed timestamps.
INVALID_TIMESTAMPS = [
    "",
    "now",
    "2024",
    "2024-1-1",
    "2023-02-29",
    "0000-01-01",
    " 2024-01-01",
    "2024-01-01\n",
    "2024-01-01Z",
    "2024-01-01T05:00",
    "2024-01-01T24:00:00",
    "2024-01-01T23:59:60",
    "2024-01-01T05:00:00.1",
    "2024-01-01T05:00:00+01:60",
    "14/1/24 9:02",
    "1/1/2024 9:02",
    "２０２４-01-01",
]


def test_timestamp_strings_are_parsed_strictly_as_utc(spark):
    lines_df = make_lines_df(spark, [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS, None])
    parsed_df = histograms.with_event_time(lines_df, "line_text").drop("line_no")
    assert {text: rest for text, *rest in collect_sorted_rows(parsed_df)} == {
        **{
            text: [instant, instant.hour, "ok"]
            for text, instant in VALID_TIMESTAMPS.items()
        },
        **{text: [None, None, "unreadable"] for text in INVALID_TIMESTAMPS},
        None: [None, None, "missing"],
    }


@pytest.mark.parametrize(
    ("sql_type", "value", "instant"),
    [
        ("TIMESTAMP", utc(1969, 12, 31, 0, 30), utc(1969, 12, 31, 0, 30)),
        (
            "TIMESTAMP_NTZ",
            datetime(2024, 10, 6, 2, 30, 0, 7),
            utc(2024, 10, 6, 2, 30, 0, 7),
        ),
        (
            "TIMESTAMP_NTZ",
            datetime(1969, 1, 1, 0, 59, 59, 9),
            utc(1969, 1, 1, 0, 59, 59, 9),
        ),
        ("DATE", date(2024, 1, 1), utc(2024, 1, 1)),
        ("BIGINT", 3_600_000, utc(1970, 1, 1, 1)),
    ],
)
def test_time_column_is_converted_by_data_type(spark, sql_type, value, instant):
    converted_df = histograms.with_event_time(
        table(spark, [(value,)], f"t {sql_type}"), "t"
    )
    assert collect_sorted_rows(converted_df.select("happened_at", "hour")) == [
        (instant, instant.hour)
    ]


def test_custom_timestamp_format_is_parsed_as_utc(spark):
    lines_df = make_lines_df(spark, ["06.10.2024 02h30", "2024-10-06"])
    parsed_df = histograms.with_event_time(
        lines_df, "line_text", layout="dd.MM.yyyy HH'h'mm"
    )
    assert collect_sorted_rows(parsed_df.select("happened_at")) == [
        (None,),
        (utc(2024, 10, 6, 2, 30),),
    ]


def test_histogram_is_published_in_rank_order_with_nulls_first_on_ties(spark, output):
    timestamp_strings = ["1/1/24 9:00"] * 3 + [
        "1/1/24 7:00",
        "1/2/24 7:59",
        "1/1/24 3:00",
        "1/1/24 3:01",
    ]
    lines_df = make_lines_df(spark, [*timestamp_strings, None, "?"])
    report = jobs.publish_hour_histogram(lines_df, "line_text", output)
    assert report.n_unreadable == 1
    assert collect_sorted_rows(report.histogram) == [
        (1, 9, 3),
        (2, None, 2),
        (3, 3, 2),
        (4, 7, 2),
    ]
    assert list(map(json.loads, read_output_lines(output))) == [
        {"_id": {"hour": hour}, "N": n}
        for _, hour, n in collect_sorted_rows(report.histogram)
    ]


def test_strict_mode_rejects_unparseable_timestamps_but_allows_nulls(spark, output):
    with pytest.raises(PySparkException, match="unreadable time: soon"):
        jobs.publish_hour_histogram(
            make_lines_df(spark, ["soon"]), "line_text", output, strict=True
        )
    assert not Path(output).exists()
    histogram_df = histograms.hour_histogram(
        make_lines_df(spark, [None]), "line_text", strict=True
    )
    assert collect_sorted_rows(histogram_df) == [(1, None, 1)]


def test_district_histogram_prunes_nested_columns(spark, small_data):
    plan = get_physical_plan(queries.hour_histogram_by_district(spark, small_data))
    assert "ReadSchema: struct<cdatetime:timestamp,area:struct<district:int>>" in plan


def test_weekly_histogram_handles_daylight_saving_time(spark):
    zone = "America/Los_Angeles"
    starts = [utc(2024, 3, 10, 6), utc(2024, 11, 3, 5), utc(1969, 12, 31)]
    instants = [
        start + timedelta(minutes=30 * step) for start in starts for step in range(14)
    ]
    local_times = [instant.astimezone(ZoneInfo(zone)) for instant in instants]
    expected_counts = Counter((dt.isoweekday(), dt.hour) for dt in local_times)
    df = table(spark, [(instant,) for instant in [*instants, None]], "t TIMESTAMP")
    assert collect_sorted_rows(histograms.weekly_clock_histogram(df, "t", zone)) == [
        (weekday, hour, expected_counts[weekday, hour])
        for weekday in range(1, 8)
        for hour in range(24)
    ]


def test_sampled_histogram_is_within_tolerance_and_deterministic(spark, medium_data):
    exact = run_sql(queries.HOUR_HISTOGRAM_FROM_DATES_SQL, medium_data).to_pydict()
    exact_counts = dict(zip(exact["hour"], exact["n"]))
    estimates = collect_sorted_rows(queries.hour_histogram_sampled(spark, medium_data))
    assert [row[0] for row in estimates] == [None, *range(24)]
    for hour, n_sampled, n_estimate, margin in estimates:
        assert n_estimate == 10 * n_sampled
        assert margin == pytest.approx(1.96 * math.sqrt(90 * n_sampled))
        assert abs(n_estimate - exact_counts[hour]) <= 15 * math.sqrt(
            exact_counts[hour]
        )
    assert (
        collect_sorted_rows(queries.hour_histogram_sampled(spark, medium_data))
        == estimates
    )


def test_export_timestamps_are_classified_by_json_type(spark):
    cases = {
        '"2024-01-01"': ("text", utc(2024, 1, 1)),
        '"1000"': ("text", None),
        '{"$date": "2024-01-01T05:00:00Z", "x": 1}': ("date", utc(2024, 1, 1, 5)),
        '{"$date": 1000}': ("date", None),
        '{"$date": null}': ("date", None),
        "-1000": ("number", utc(1969, 12, 31, 23, 59, 59)),
        "253402300800000": ("number", None),
        "99999999999999999999": ("number", None),
        "9" * 39: ("number", None),
        "1e3": ("other", None),
        "null": ("missing", None),
        "1000.0": ("other", None),
        "false": ("other", None),
        '["2024-01-01"]': ("other", None),
        '{"$Date": "2024-01-01"}': ("other", None),
    }
    lines_df = make_lines_df(
        spark, [f'{{"cdatetime": {value}, "_id": 1}}' for value in cases]
    )
    decoded_rows = collect_sorted_rows(
        decode_export(lines_df).select("line_no", "time_kind", "cdatetime")
    )
    assert dict(zip(cases, (row[1:] for row in decoded_rows))) == cases


def test_export_fields_with_wrong_type_become_null(spark):
    # Synthetic test documents.
    lines = [
        '{"_id": 1, "area": {"district": 7}, "category": " r\\u00e9 "}',
        '{"_id": 2, "area": {"district": "7"}, "category": 5}',
        '{"_id": 3, "area": {"district": 3000000000}, "Category": "x"}',
        '{"_id": -9223372036854775808, "area": "north"}',
    ]
    decoded_df = decode_export(make_lines_df(spark, lines)).select(
        "doc_id", "district", "category"
    )
    assert collect_sorted_rows(decoded_df) == [
        (-(2**63), None, None),
        (1, 7, " ré "),
        (2, None, None),
        (3, None, None),
    ]


def test_export_decoding_tolerates_duplicate_and_sentinel_keys(spark):
    # Synthetic test documents.
    lines = [
        '{"_id":1,"cdatetime":"2024-01-01","area":{"district":1,"district":2}}',
        '{"_id":2,"descr":{"a":1,"a":2}}',
        '{"_id":3,"__end_of_text__":"x"}',
    ]
    decoded_df = decode_export(make_lines_df(spark, lines)).select(
        "doc_id", "status", "district"
    )
    assert collect_sorted_rows(decoded_df) == [
        (1, "ok", 2),
        (2, "ok", None),
        (3, "ok", None),
    ]


def test_dump_and_restore_round_trip_through_extended_json(spark, output):
    early = utc(1969, 12, 31, 23, 59, 59, 999_500)
    late = utc(2024, 1, 1, 5)
    text = ' "é"\r\n\u2028null'
    rows = [
        (-1, early, {"district": 3}, "", text, late),
        (255, None, None, None, None, late),
    ]
    jobs.dump_incidents(table(spark, rows, "incidents"), f"{output}/dump")
    assert json.loads(max(read_output_lines(f"{output}/dump"))) == {
        "_id": {"$oid": "00000000ffffffffffffffff"},
        "cdatetime": {"$date": {"$numberLong": "-1"}},
        "stored_at": {"$date": "2024-01-01T05:00:00.000Z"},
        "area": {"district": 3, "beat": None},
        "category": "",
        "descr": text,
    }
    assert collect_sorted_rows(
        jobs.restore_incidents(spark, f"{output}/dump", f"{output}/restored")
    ) == [
        ("0" * 22 + "ff", None, None, None, None, None, late, None),
        (
            "0" * 8 + "f" * 16,
            early.replace(microsecond=999_000),
            3,
            None,
            "",
            text,
            late,
            23,
        ),
    ]
    histogram_lines = read_output_lines(f"{output}/restored/histogram")
    assert histogram_lines == [
        '{"_id":{"hour":null},"N":1}',
        '{"_id":{"hour":23},"N":1}',
    ]


def test_malformed_lines_are_quarantined(spark, output):
    # Synthetic malformed lines.
    malformed = [
        "",
        "",
        "null",
        '{"_id": 1',
        '{"_id": 1}{"_id": 2}',
        '{"_id": 1},{"_id": 2}',
    ]
    malformed += [
        '[{"_id": 1}]',
        '{"_id": "1"}',
        '{"_id": 1.0}',
        '{"_ID": 1}',
        f'{{"_id": {2**63}}}',
    ]
    malformed += ['{"_id": 1},{"__end_of_text__":true}]} junk']
    lines_df = make_lines_df(
        spark, ['{"_id": 1, "cdatetime": 0}', ' {"_id": 2} ', *malformed]
    )
    assert collect_sorted_rows(
        jobs.publish_export_histogram(lines_df, f"{output}/a")
    ) == [(1, None, 1), (2, 0, 1)]
    excluded_rows = spark.read.parquet(f"{output}/a/lines/status=malformed").collect()
    assert Counter(row.line_text for row in excluded_rows) == Counter(malformed)
    jobs.load_export(lines_df, f"{output}/b")
    quarantined_df = spark.read.parquet(f"{output}/b/status=malformed").select(
        "line_no", "line_text"
    )
    assert collect_sorted_rows(quarantined_df) == list(enumerate(malformed, start=3))


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 1, 0)])
def test_upsert_keeps_latest_version_regardless_of_batch_order(spark, output, order):
    noon, later = utc(2024, 1, 1, 12), utc(2024, 1, 2)
    area = {"district": 1, "beat": "A"}
    existing_rows = [
        (incident_id, noon, area, "stored", "text", noon) for incident_id in (1, 2, 3)
    ]
    # All reports are synthetic, including the invalid ones.
    batches = [
        [
            (10, 1, None, None, "tie beats stored", None, noon),
            (11, 2, "2024-01-01", area, "too old", None, utc(2023, 1, 1)),
            (15, 4, "1/5/24 7:00", area, "greater id", None, later),
            (13, 3, "unknown", area, "unreadable", None, later),
        ],
        [
            (14, 4, "2024-01-01", area, "smaller id", None, later),
            (16, None, "2024-01-01", area, "no incident", None, later),
            (13, 3, "unknown", area, "unreadable", None, later),
        ],
    ]
    collection = jobs.IncidentCollection(spark, output)
    collection.start_from(table(spark, existing_rows, "incidents"))
    for batch_id in order:
        collection.add_reports(
            table(spark, batches[batch_id] * 2, "incident_reports"), str(batch_id)
        )
    assert collect_sorted_rows(collection.table.read()) == [
        (1, None, None, None, "tie beats stored", None, noon, 10),
        (2, noon, 1, "A", "stored", "text", noon, None),
        (3, noon, 1, "A", "stored", "text", noon, None),
        (4, utc(2024, 1, 5, 7), 1, "A", "greater id", None, later, 15),
    ]
    rejected_df = collection.rejected.read().select("report_id", "reason")
    assert collect_sorted_rows(rejected_df) == [
        (13, "unreadable_time"),
        (16, "no_incident_id"),
    ]
